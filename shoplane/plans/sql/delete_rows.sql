-- Logged deletes: the first request for an existing key succeeds, the rest are not found.
WITH reqs AS (
    SELECT DISTINCT request_id, route, path_id FROM api_request WHERE route IN (
        'DELETE /api/orders/:orderId', 'DELETE /api/order-items/:itemId', 'DELETE /api/addresses/:id',
        'DELETE /api/categories/:id', 'DELETE /api/types/:id', 'DELETE /api/brands/:id', 'DELETE /api/products/:productId')
), k AS (
    SELECT request_id,
           CASE route WHEN 'DELETE /api/orders/:orderId' THEN 'shop_order' WHEN 'DELETE /api/order-items/:itemId' THEN 'order_items'
                      WHEN 'DELETE /api/addresses/:id' THEN 'address' WHEN 'DELETE /api/categories/:id' THEN 'category'
                      WHEN 'DELETE /api/types/:id' THEN 'product_type' WHEN 'DELETE /api/brands/:id' THEN 'product_brand'
                      ELSE 'product' END AS resource,
           CASE WHEN regexp_full_match(trim(path_id, ' '), '[0-9]+') AND TRY_CAST(trim(path_id, ' ') AS BIGINT) > 0
                THEN TRY_CAST(trim(path_id, ' ') AS BIGINT) END AS "key"
    FROM reqs
), keys AS (
    SELECT 'shop_order' AS r, OrderId AS k FROM shop_order UNION ALL SELECT 'order_items', ItemId FROM order_items
    UNION ALL SELECT 'address', AddressId FROM address UNION ALL SELECT 'category', CategoryId FROM category
    UNION ALL SELECT 'product_type', TypeId FROM product_type UNION ALL SELECT 'product_brand', BrandId FROM product_brand
    UNION ALL SELECT 'product', ProductId FROM product
), f AS (
    SELECT resource, "key", min(request_id) AS first_id FROM k WHERE "key" IS NOT NULL GROUP BY resource, "key"
)
SELECT k.request_id, k.resource, k."key",
       CASE WHEN k."key" IS NULL THEN 'invalid'
            WHEN k.request_id = f.first_id AND EXISTS (SELECT 1 FROM keys WHERE keys.r = k.resource AND keys.k = k."key") THEN 'ok'
            ELSE 'not_found' END AS status
FROM k LEFT JOIN f ON f.resource = k.resource AND f."key" = k."key"
