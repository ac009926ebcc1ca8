-- Read-by-id requests answered with found or not found.
WITH reqs AS (
    SELECT DISTINCT request_id, route, path_id FROM api_request WHERE route IN (
        'GET /api/order-items/:itemId', 'GET /api/addresses/:id', 'GET /api/categories/:id', 'GET /api/types/:id',
        'GET /api/brands/:id', 'GET /api/products/:productId', 'GET /user_tb/:userId', 'GET /admin_tb/:AdminId')
), keyed AS (
    SELECT request_id,
           CASE route WHEN 'GET /api/order-items/:itemId' THEN 'order_items' WHEN 'GET /api/addresses/:id' THEN 'address'
                      WHEN 'GET /api/categories/:id' THEN 'category' WHEN 'GET /api/types/:id' THEN 'product_type'
                      WHEN 'GET /api/brands/:id' THEN 'product_brand' WHEN 'GET /api/products/:productId' THEN 'product'
                      WHEN 'GET /user_tb/:userId' THEN 'user_tb' ELSE 'admin_tb' END AS resource,
           CASE WHEN regexp_full_match(trim(path_id, ' '), '[0-9]+') AND TRY_CAST(trim(path_id, ' ') AS BIGINT) > 0
                THEN TRY_CAST(trim(path_id, ' ') AS BIGINT) END AS "key"
    FROM reqs
), keys AS (
    SELECT 'order_items' AS r, ItemId AS k FROM order_items UNION ALL SELECT 'address', AddressId FROM address
    UNION ALL SELECT 'category', CategoryId FROM category UNION ALL SELECT 'product_type', TypeId FROM product_type
    UNION ALL SELECT 'product_brand', BrandId FROM product_brand UNION ALL SELECT 'product', ProductId FROM product
    UNION ALL SELECT 'user_tb', UserId FROM user_tb UNION ALL SELECT 'admin_tb', AdminId FROM admin_tb
)
SELECT q.request_id, q.resource, q."key", EXISTS (SELECT 1 FROM keys WHERE keys.r = q.resource AND keys.k = q."key") AS found
FROM keyed q
