-- One outbox row per pending order named by at least one valid confirmation request.
WITH reqs AS (
    SELECT DISTINCT request_id, request_ts, CASE WHEN json_valid(body) THEN body END AS body FROM api_request WHERE route = 'POST /api/send-order-confirmation-email'
), p AS (
    SELECT request_id, request_ts,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.orderId') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                     AND TRY_CAST(json_extract_string(body, '$.orderId') AS DOUBLE) = floor(TRY_CAST(json_extract_string(body, '$.orderId') AS DOUBLE))
                     AND TRY_CAST(json_extract_string(body, '$.orderId') AS DOUBLE) > 0
                THEN TRY_CAST(TRY_CAST(json_extract_string(body, '$.orderId') AS DOUBLE) AS BIGINT) END AS OrderId
    FROM reqs
), per AS (
    SELECT OrderId, min(request_id) AS first_request_id, arg_min(request_ts, request_id) AS first_request_ts,
           count(DISTINCT request_id) AS request_count
    FROM p WHERE OrderId IS NOT NULL GROUP BY OrderId
)
SELECT per.OrderId, per.first_request_id, per.first_request_ts, CAST(per.request_count AS BIGINT) AS request_count, u.Email AS recipient
FROM per JOIN shop_order o ON o.OrderId = per.OrderId JOIN user_tb u ON u.UserId = o.UserID
WHERE NOT coalesce(o.confirmation_email_sent, false)
