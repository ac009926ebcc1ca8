-- Every product with its ordered image records.
WITH g AS (
    SELECT ProductID, list({'ImageId': ImageId, 'ImageUrl': Image_url, 'SortOrder': SortOrder}
                           ORDER BY SortOrder NULLS FIRST, ImageId) AS imgs
    FROM product_image WHERE ProductID IS NOT NULL GROUP BY ProductID
)
SELECT p.*, coalesce(g.imgs, []) AS Images FROM product p LEFT JOIN g ON g.ProductID = p.ProductId
