-- Gallery rule checks per product id found in the catalog or in the images.
WITH s AS (
    SELECT ProductID, count(*) AS image_count, count(*) FILTER (WHERE SortOrder = 0) AS cover_count,
           count(*) FILTER (WHERE Image_url IS NULL OR Image_url = '') AS null_url_count, max(SortOrder) AS max_sort
    FROM product_image WHERE ProductID IS NOT NULL GROUP BY ProductID
), ids AS (
    SELECT ProductId AS id FROM product UNION SELECT ProductID FROM s
)
SELECT ids.id AS ProductId, p.ProductId IS NOT NULL AS in_catalog,
       CAST(coalesce(s.image_count, 0) AS BIGINT) AS image_count, CAST(coalesce(s.cover_count, 0) AS BIGINT) AS cover_count,
       CAST(coalesce(s.null_url_count, 0) AS BIGINT) AS null_url_count, s.max_sort,
       coalesce(s.image_count, 0) > 0 AND coalesce(s.cover_count, 0) = 0 AS no_cover,
       coalesce(s.cover_count, 0) > 1 AS multiple_covers, coalesce(s.image_count, 0) > 5 AS over_quota,
       p.ProductId IS NULL AS orphan
FROM ids LEFT JOIN product p ON p.ProductId = ids.id LEFT JOIN s ON s.ProductID = ids.id
