-- The first image of each product by (SortOrder nulls first, ImageId).
SELECT ProductID, ImageId, Image_url AS ImageUrl, SortOrder FROM (
    SELECT *, row_number() OVER (PARTITION BY ProductID ORDER BY SortOrder NULLS FIRST, ImageId) AS rn
    FROM product_image WHERE ProductID IS NOT NULL
) WHERE rn = 1
