-- Product-page requests answered with the product and its images, or not found.
WITH g AS (
    SELECT ProductID, list({'ImageId': ImageId, 'ImageUrl': Image_url, 'SortOrder': SortOrder}
                           ORDER BY SortOrder NULLS FIRST, ImageId) AS imgs
    FROM product_image WHERE ProductID IS NOT NULL GROUP BY ProductID
), reqs AS (
    SELECT DISTINCT request_id, path_id FROM api_request WHERE route = 'GET /api/products-with-images/:productId'
), keyed AS (
    SELECT request_id, CASE WHEN regexp_full_match(trim(path_id, ' '), '[0-9]+') AND TRY_CAST(trim(path_id, ' ') AS BIGINT) > 0
                            THEN TRY_CAST(trim(path_id, ' ') AS BIGINT) END AS k
    FROM reqs
)
SELECT r.request_id, p.ProductId IS NOT NULL AS found, coalesce(p.ProductId, r.k) AS ProductId,
       p.CategoryID, p.ProductName, p.ProductDescription, p.Price, p.BrandID, p.TypeID, p.Dimensions, p.Weight,
       p.IsAvailable, p.IsBestSeller, p.StockQuantity, p.CreatedAt, p.UpdatedAt,
       CASE WHEN p.ProductId IS NOT NULL THEN coalesce(g.imgs, []) END AS Images
FROM keyed r LEFT JOIN product p ON p.ProductId = r.k LEFT JOIN g ON g.ProductID = p.ProductId
