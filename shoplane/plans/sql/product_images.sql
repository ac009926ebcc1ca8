-- Every image with its position in its product's gallery.
SELECT ProductID, ImageId, Image_url AS ImageUrl, SortOrder, UploadedAt,
       CAST(row_number() OVER (PARTITION BY ProductID ORDER BY SortOrder NULLS FIRST, ImageId) AS INTEGER) AS position
FROM product_image
