WITH asked AS (
  SELECT DISTINCT request_id,
         CASE WHEN regexp_full_match(trim(path_id, ' '), '[0-9]+') THEN nullif(try_cast(trim(path_id, ' ') AS BIGINT), 0) END AS ProductID
  FROM api_request WHERE route = 'GET /api/products/:productId/images'
)
SELECT a.request_id, a.ProductID,
       coalesce(list({'ImageId': i.ImageId, 'ImageUrl': i.Image_url, 'SortOrder': i.SortOrder, 'UploadedAt': i.UploadedAt}
                     ORDER BY i.SortOrder ASC NULLS FIRST, i.ImageId) FILTER (WHERE i.ImageId IS NOT NULL), []) AS Images
FROM asked a LEFT JOIN product_image i ON i.ProductID = a.ProductID
GROUP BY ALL
