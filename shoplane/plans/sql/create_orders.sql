-- Direct order creations with required fields checked and an order number assigned.
WITH reqs AS (
    SELECT DISTINCT request_id, request_ts, route, CASE WHEN json_valid(body) THEN body END AS body
    FROM api_request WHERE route IN ('POST /api/orders')
), b AS (
    SELECT request_id, request_ts, route,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
    FROM reqs
), v AS (
    SELECT request_id, request_ts, route, 
           CASE WHEN j IS NULL THEN 'malformed_body' WHEN NOT (NOT coalesce(json_type(j, '$.UserID') IS NULL OR json_type(j, '$.UserID') = 'NULL' OR (json_type(j, '$.UserID') = 'VARCHAR' AND json_extract_string(j, '$.UserID') = '') OR (json_type(j, '$.UserID') = 'BOOLEAN' AND json_extract_string(j, '$.UserID') = 'false') OR (json_type(j, '$.UserID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (NOT coalesce(json_type(j, '$.ShippingAddrID') IS NULL OR json_type(j, '$.ShippingAddrID') = 'NULL' OR (json_type(j, '$.ShippingAddrID') = 'VARCHAR' AND json_extract_string(j, '$.ShippingAddrID') = '') OR (json_type(j, '$.ShippingAddrID') = 'BOOLEAN' AND json_extract_string(j, '$.ShippingAddrID') = 'false') OR (json_type(j, '$.ShippingAddrID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.ShippingAddrID') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (NOT coalesce(json_type(j, '$.TotalAmount') IS NULL OR json_type(j, '$.TotalAmount') = 'NULL' OR (json_type(j, '$.TotalAmount') = 'VARCHAR' AND json_extract_string(j, '$.TotalAmount') = '') OR (json_type(j, '$.TotalAmount') = 'BOOLEAN' AND json_extract_string(j, '$.TotalAmount') = 'false') OR (json_type(j, '$.TotalAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.TotalAmount') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (NOT coalesce(json_type(j, '$.OrderStatus') IS NULL OR json_type(j, '$.OrderStatus') = 'NULL' OR (json_type(j, '$.OrderStatus') = 'VARCHAR' AND json_extract_string(j, '$.OrderStatus') = '') OR (json_type(j, '$.OrderStatus') = 'BOOLEAN' AND json_extract_string(j, '$.OrderStatus') = 'false') OR (json_type(j, '$.OrderStatus') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.OrderStatus') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (NOT coalesce(json_type(j, '$.PaymentStatus') IS NULL OR json_type(j, '$.PaymentStatus') = 'NULL' OR (json_type(j, '$.PaymentStatus') = 'VARCHAR' AND json_extract_string(j, '$.PaymentStatus') = '') OR (json_type(j, '$.PaymentStatus') = 'BOOLEAN' AND json_extract_string(j, '$.PaymentStatus') = 'false') OR (json_type(j, '$.PaymentStatus') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.PaymentStatus') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (((json_type(j, '$.UserID') IS NULL OR json_type(j, '$.UserID') = 'NULL') OR (CASE WHEN (json_type(j, '$.UserID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.UserID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.UserID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.UserID') AS BIGINT) END) IS NOT NULL) AND ((json_type(j, '$.ShippingAddrID') IS NULL OR json_type(j, '$.ShippingAddrID') = 'NULL') OR (CASE WHEN (json_type(j, '$.ShippingAddrID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.ShippingAddrID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.ShippingAddrID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.ShippingAddrID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.ShippingAddrID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ShippingAddrID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.ShippingAddrID') AS BIGINT) END) IS NOT NULL) AND ((json_type(j, '$.BillingAddrID') IS NULL OR json_type(j, '$.BillingAddrID') = 'NULL') OR (CASE WHEN (json_type(j, '$.BillingAddrID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.BillingAddrID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.BillingAddrID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.BillingAddrID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.BillingAddrID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.BillingAddrID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.BillingAddrID') AS BIGINT) END) IS NOT NULL) AND ((json_type(j, '$.TotalAmount') IS NULL OR json_type(j, '$.TotalAmount') = 'NULL') OR (CASE WHEN json_type(j, '$.TotalAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.TotalAmount') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) WHEN json_type(j, '$.TotalAmount') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.TotalAmount')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.TotalAmount')) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END) IS NOT NULL) AND ((json_type(j, '$.OrderStatus') IS NULL OR json_type(j, '$.OrderStatus') = 'NULL') OR (CASE WHEN json_type(j, '$.OrderStatus') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.OrderStatus') END) IS NOT NULL) AND ((json_type(j, '$.PaymentStatus') IS NULL OR json_type(j, '$.PaymentStatus') = 'NULL') OR (CASE WHEN json_type(j, '$.PaymentStatus') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.PaymentStatus') END) IS NOT NULL)) THEN 'bad_value' END AS reason,
           CASE WHEN NOT (json_type(j, '$.UserID') IS NULL OR json_type(j, '$.UserID') = 'NULL') THEN CASE WHEN (json_type(j, '$.UserID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.UserID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.UserID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.UserID') AS BIGINT) END END AS UserID, CASE WHEN NOT (json_type(j, '$.ShippingAddrID') IS NULL OR json_type(j, '$.ShippingAddrID') = 'NULL') THEN CASE WHEN (json_type(j, '$.ShippingAddrID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.ShippingAddrID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.ShippingAddrID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.ShippingAddrID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.ShippingAddrID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ShippingAddrID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.ShippingAddrID') AS BIGINT) END END AS ShippingAddrID, CASE WHEN NOT (json_type(j, '$.BillingAddrID') IS NULL OR json_type(j, '$.BillingAddrID') = 'NULL') THEN CASE WHEN (json_type(j, '$.BillingAddrID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.BillingAddrID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.BillingAddrID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.BillingAddrID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.BillingAddrID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.BillingAddrID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.BillingAddrID') AS BIGINT) END END AS BillingAddrID, CASE WHEN NOT (json_type(j, '$.TotalAmount') IS NULL OR json_type(j, '$.TotalAmount') = 'NULL') THEN CASE WHEN json_type(j, '$.TotalAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.TotalAmount') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) WHEN json_type(j, '$.TotalAmount') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.TotalAmount')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.TotalAmount')) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END END AS TotalAmount, CASE WHEN NOT (json_type(j, '$.OrderStatus') IS NULL OR json_type(j, '$.OrderStatus') = 'NULL') THEN CASE WHEN json_type(j, '$.OrderStatus') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.OrderStatus') END END AS OrderStatus, CASE WHEN NOT (json_type(j, '$.PaymentStatus') IS NULL OR json_type(j, '$.PaymentStatus') = 'NULL') THEN CASE WHEN json_type(j, '$.PaymentStatus') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.PaymentStatus') END END AS PaymentStatus
    FROM b
)
SELECT request_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'invalid' END AS status, reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT coalesce(max(OrderId), 0) FROM shop_order)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS BIGINT) AS OrderId,
       CASE WHEN reason IS NULL THEN UserID END AS UserID, CASE WHEN reason IS NULL THEN ShippingAddrID END AS ShippingAddrID, CASE WHEN reason IS NULL THEN BillingAddrID END AS BillingAddrID, CASE WHEN reason IS NULL THEN TotalAmount END AS TotalAmount, CASE WHEN reason IS NULL THEN OrderStatus END AS OrderStatus, CASE WHEN reason IS NULL THEN PaymentStatus END AS PaymentStatus, CASE WHEN reason IS NULL THEN OrderNumber END AS OrderNumber, CASE WHEN reason IS NULL THEN OrderDate END AS OrderDate, CASE WHEN reason IS NULL THEN CreatedAt END AS CreatedAt
FROM (SELECT *, 'ORD-' || (epoch_us(request_ts) // 1000) AS OrderNumber, request_ts AS OrderDate, request_ts AS CreatedAt FROM v)
