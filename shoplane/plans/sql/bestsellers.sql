-- Catalog rows whose stored bestseller flag is true.
WITH g AS (
    SELECT ProductID, list(Image_url ORDER BY SortOrder NULLS FIRST, ImageId) FILTER (WHERE Image_url IS NOT NULL) AS urls
    FROM product_image WHERE ProductID IS NOT NULL GROUP BY ProductID
)
SELECT p.*, coalesce(g.urls, []::VARCHAR[]) AS ImageUrls FROM product p LEFT JOIN g ON g.ProductID = p.ProductId
WHERE p.IsBestSeller
