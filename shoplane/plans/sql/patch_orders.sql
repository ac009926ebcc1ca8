-- Orders after partial updates applied field by field in request order.
WITH reqs AS (
    SELECT DISTINCT request_id, request_ts, route, path_id, CASE WHEN json_valid(body) THEN body END AS body
    FROM api_request WHERE route IN ('PUT /api/orders/:orderId')
), b AS (
    SELECT request_id, request_ts, route,
           CASE WHEN regexp_full_match(trim(path_id, ' '), '[0-9]+') THEN TRY_CAST(trim(path_id, ' ') AS BIGINT) END AS k,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
    FROM reqs
), v AS (
    SELECT request_id, request_ts, route, k, j, CASE WHEN NOT (json_type(j, '$.UserID') IS NULL OR json_type(j, '$.UserID') = 'NULL') THEN CASE WHEN (json_type(j, '$.UserID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.UserID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.UserID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.UserID') AS BIGINT) END END AS val_UserID, json_type(j, '$.UserID') IS NOT NULL AS has_UserID, CASE WHEN NOT (json_type(j, '$.ShippingAddrID') IS NULL OR json_type(j, '$.ShippingAddrID') = 'NULL') THEN CASE WHEN (json_type(j, '$.ShippingAddrID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.ShippingAddrID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.ShippingAddrID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.ShippingAddrID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.ShippingAddrID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ShippingAddrID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.ShippingAddrID') AS BIGINT) END END AS val_ShippingAddrID, json_type(j, '$.ShippingAddrID') IS NOT NULL AS has_ShippingAddrID, CASE WHEN NOT (json_type(j, '$.BillingAddrID') IS NULL OR json_type(j, '$.BillingAddrID') = 'NULL') THEN CASE WHEN (json_type(j, '$.BillingAddrID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.BillingAddrID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.BillingAddrID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.BillingAddrID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.BillingAddrID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.BillingAddrID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.BillingAddrID') AS BIGINT) END END AS val_BillingAddrID, json_type(j, '$.BillingAddrID') IS NOT NULL AS has_BillingAddrID, CASE WHEN NOT (json_type(j, '$.TotalAmount') IS NULL OR json_type(j, '$.TotalAmount') = 'NULL') THEN CASE WHEN json_type(j, '$.TotalAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.TotalAmount') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) WHEN json_type(j, '$.TotalAmount') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.TotalAmount')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.TotalAmount')) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END END AS val_TotalAmount, json_type(j, '$.TotalAmount') IS NOT NULL AS has_TotalAmount, CASE WHEN NOT (json_type(j, '$.OrderStatus') IS NULL OR json_type(j, '$.OrderStatus') = 'NULL') THEN CASE WHEN json_type(j, '$.OrderStatus') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.OrderStatus') END END AS val_OrderStatus, json_type(j, '$.OrderStatus') IS NOT NULL AS has_OrderStatus, CASE WHEN NOT (json_type(j, '$.PaymentStatus') IS NULL OR json_type(j, '$.PaymentStatus') = 'NULL') THEN CASE WHEN json_type(j, '$.PaymentStatus') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.PaymentStatus') END END AS val_PaymentStatus, json_type(j, '$.PaymentStatus') IS NOT NULL AS has_PaymentStatus FROM b
), applying AS (
    SELECT * FROM v WHERE j IS NOT NULL AND (json_type(j, '$.UserID') IS NOT NULL OR json_type(j, '$.ShippingAddrID') IS NOT NULL OR json_type(j, '$.BillingAddrID') IS NOT NULL OR json_type(j, '$.TotalAmount') IS NOT NULL OR json_type(j, '$.OrderStatus') IS NOT NULL OR json_type(j, '$.PaymentStatus') IS NOT NULL) AND NOT ((json_type(j, '$.UserID') IS NOT NULL AND NOT coalesce(((json_type(j, '$.UserID') IS NULL OR json_type(j, '$.UserID') = 'NULL') OR (CASE WHEN (json_type(j, '$.UserID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.UserID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.UserID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.UserID') AS BIGINT) END) IS NOT NULL), false)) OR (json_type(j, '$.ShippingAddrID') IS NOT NULL AND NOT coalesce(((json_type(j, '$.ShippingAddrID') IS NULL OR json_type(j, '$.ShippingAddrID') = 'NULL') OR (CASE WHEN (json_type(j, '$.ShippingAddrID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.ShippingAddrID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.ShippingAddrID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.ShippingAddrID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.ShippingAddrID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ShippingAddrID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.ShippingAddrID') AS BIGINT) END) IS NOT NULL), false)) OR (json_type(j, '$.BillingAddrID') IS NOT NULL AND NOT coalesce(((json_type(j, '$.BillingAddrID') IS NULL OR json_type(j, '$.BillingAddrID') = 'NULL') OR (CASE WHEN (json_type(j, '$.BillingAddrID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.BillingAddrID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.BillingAddrID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.BillingAddrID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.BillingAddrID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.BillingAddrID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.BillingAddrID') AS BIGINT) END) IS NOT NULL), false)) OR (json_type(j, '$.TotalAmount') IS NOT NULL AND NOT coalesce(((json_type(j, '$.TotalAmount') IS NULL OR json_type(j, '$.TotalAmount') = 'NULL') OR (CASE WHEN json_type(j, '$.TotalAmount') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.TotalAmount') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) WHEN json_type(j, '$.TotalAmount') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.TotalAmount')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.TotalAmount')) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END) IS NOT NULL), false)) OR (json_type(j, '$.OrderStatus') IS NOT NULL AND NOT coalesce(((json_type(j, '$.OrderStatus') IS NULL OR json_type(j, '$.OrderStatus') = 'NULL') OR (CASE WHEN json_type(j, '$.OrderStatus') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.OrderStatus') END) IS NOT NULL), false)) OR (json_type(j, '$.PaymentStatus') IS NOT NULL AND NOT coalesce(((json_type(j, '$.PaymentStatus') IS NULL OR json_type(j, '$.PaymentStatus') = 'NULL') OR (CASE WHEN json_type(j, '$.PaymentStatus') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.PaymentStatus') END) IS NOT NULL), false))) AND k IN (SELECT OrderId FROM shop_order WHERE OrderId IS NOT NULL)
), a AS (
    SELECT k, bool_or(has_UserID) AS has_UserID, arg_max_null(val_UserID, request_id) FILTER (WHERE has_UserID) AS val_UserID, bool_or(has_ShippingAddrID) AS has_ShippingAddrID, arg_max_null(val_ShippingAddrID, request_id) FILTER (WHERE has_ShippingAddrID) AS val_ShippingAddrID, bool_or(has_BillingAddrID) AS has_BillingAddrID, arg_max_null(val_BillingAddrID, request_id) FILTER (WHERE has_BillingAddrID) AS val_BillingAddrID, bool_or(has_TotalAmount) AS has_TotalAmount, arg_max_null(val_TotalAmount, request_id) FILTER (WHERE has_TotalAmount) AS val_TotalAmount, bool_or(has_OrderStatus) AS has_OrderStatus, arg_max_null(val_OrderStatus, request_id) FILTER (WHERE has_OrderStatus) AS val_OrderStatus, bool_or(has_PaymentStatus) AS has_PaymentStatus, arg_max_null(val_PaymentStatus, request_id) FILTER (WHERE has_PaymentStatus) AS val_PaymentStatus, arg_max(request_ts, request_id) FILTER (WHERE route IN ('PUT /api/orders/:orderId')) AS stamp FROM applying GROUP BY k
)
SELECT t.OrderId, CASE WHEN coalesce(a.has_UserID, false) THEN a.val_UserID ELSE t.UserID END AS UserID, t.OrderNumber, t.OrderDate, CASE WHEN coalesce(a.has_ShippingAddrID, false) THEN a.val_ShippingAddrID ELSE t.ShippingAddrID END AS ShippingAddrID, CASE WHEN coalesce(a.has_BillingAddrID, false) THEN a.val_BillingAddrID ELSE t.BillingAddrID END AS BillingAddrID, CASE WHEN coalesce(a.has_TotalAmount, false) THEN a.val_TotalAmount ELSE t.TotalAmount END AS TotalAmount, CASE WHEN coalesce(a.has_OrderStatus, false) THEN a.val_OrderStatus ELSE t.OrderStatus END AS OrderStatus, CASE WHEN coalesce(a.has_PaymentStatus, false) THEN a.val_PaymentStatus ELSE t.PaymentStatus END AS PaymentStatus, t.confirmation_email_sent, t.email_sent_at, t.CreatedAt, coalesce(date_trunc('second', a.stamp), t.UpdatedAt) AS UpdatedAt
FROM shop_order t LEFT JOIN a ON a.k = t.OrderId
