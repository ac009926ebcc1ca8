-- Confirmation-mail requests classified by the state of the named order.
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
)
SELECT p.request_id, p.request_ts, p.OrderId,
       CASE WHEN p.OrderId IS NULL THEN 'invalid' WHEN o.OrderId IS NULL THEN 'not_found'
            WHEN coalesce(o.confirmation_email_sent, false) THEN 'already_sent' ELSE 'pending' END AS state
FROM p LEFT JOIN shop_order o ON o.OrderId = p.OrderId
