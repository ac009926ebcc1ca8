-- 'Orders of a user' reads answered with the flat order rows.
WITH reqs AS (
    SELECT DISTINCT request_id, path_id FROM api_request WHERE route = 'GET /api/orders/user/:userId'
), keyed AS (
    SELECT request_id, CASE WHEN regexp_full_match(trim(path_id, ' '), '[0-9]+') THEN TRY_CAST(trim(path_id, ' ') AS BIGINT) END AS k
    FROM reqs
)
SELECT r.request_id, o.* FROM keyed r JOIN shop_order o ON o.UserID = r.k WHERE r.k > 0
