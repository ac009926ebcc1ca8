-- 'Lines of an order' reads answered with the flat line rows.
WITH reqs AS (
    SELECT DISTINCT request_id, path_id FROM api_request WHERE route = 'GET /api/order-items/order/:orderId'
), keyed AS (
    SELECT request_id, CASE WHEN regexp_full_match(trim(path_id, ' '), '[0-9]+') THEN TRY_CAST(trim(path_id, ' ') AS BIGINT) END AS k
    FROM reqs
)
SELECT r.request_id, i.* FROM keyed r JOIN order_items i ON i.OrderID = r.k WHERE r.k > 0
