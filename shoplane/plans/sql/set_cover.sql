-- Images after all cover changes: per product the last chosen image is the cover and every
-- other image that was a cover at some point (before the first change, or chosen earlier)
-- takes its own ImageId as SortOrder.
WITH reqs AS (
    SELECT DISTINCT request_id, path_id FROM api_request WHERE route = 'PUT /api/images/:imageId/set-cover'
), k AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(trim(path_id, ' '), '[0-9]+') AND TRY_CAST(trim(path_id, ' ') AS BIGINT) > 0
                THEN TRY_CAST(trim(path_id, ' ') AS BIGINT) END AS key
    FROM reqs
), c AS (
    SELECT k.request_id, i.ImageId, i.ProductID FROM k JOIN product_image i ON i.ImageId = k.key
), last AS (
    SELECT ProductID, arg_max(ImageId, request_id) AS last_id FROM c WHERE ProductID IS NOT NULL GROUP BY ProductID
)
SELECT i.ImageId, i.ProductID, i.Image_url,
       CASE WHEN l.ProductID IS NOT NULL AND i.ImageId = l.last_id THEN 0
            WHEN l.ProductID IS NOT NULL AND (coalesce(i.SortOrder = 0, false) OR i.ImageId IN (SELECT ImageId FROM c)) THEN i.ImageId
            WHEN i.ProductID IS NULL AND i.ImageId IN (SELECT ImageId FROM c) THEN 0
            ELSE i.SortOrder END AS SortOrder,
       i.UploadedAt
FROM product_image i LEFT JOIN last l ON l.ProductID = i.ProductID
