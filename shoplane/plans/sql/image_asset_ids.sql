-- Hosting asset id of every stored image URL.
WITH parts AS (
    SELECT ImageId, ProductID, string_split(Image_url, '/') AS seg FROM product_image
    WHERE Image_url IS NOT NULL AND Image_url <> ''
), taken AS (
    SELECT ImageId, ProductID,
           CASE WHEN list_position(seg, 'upload') IS NOT NULL THEN seg[list_position(seg, 'upload') + 1:] ELSE seg END AS t
    FROM parts
)
SELECT ImageId, ProductID,
       CASE WHEN len(t) = 0 THEN ''
            ELSE array_to_string(list_concat(t[1:len(t) - 1], [split_part(t[len(t)], '.', 1)]), '/') END AS asset_id
FROM taken
