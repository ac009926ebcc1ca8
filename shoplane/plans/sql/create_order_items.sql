-- Direct order-line creations with required fields checked; nothing recomputed.
WITH reqs AS (
    SELECT DISTINCT request_id, request_ts, route, CASE WHEN json_valid(body) THEN body END AS body
    FROM api_request WHERE route IN ('POST /api/order-items')
), b AS (
    SELECT request_id, request_ts, route,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
    FROM reqs
), v AS (
    SELECT request_id, request_ts, route, 
           CASE WHEN j IS NULL THEN 'malformed_body' WHEN NOT (NOT coalesce(json_type(j, '$.OrderID') IS NULL OR json_type(j, '$.OrderID') = 'NULL' OR (json_type(j, '$.OrderID') = 'VARCHAR' AND json_extract_string(j, '$.OrderID') = '') OR (json_type(j, '$.OrderID') = 'BOOLEAN' AND json_extract_string(j, '$.OrderID') = 'false') OR (json_type(j, '$.OrderID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.OrderID') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (NOT coalesce(json_type(j, '$.ProductID') IS NULL OR json_type(j, '$.ProductID') = 'NULL' OR (json_type(j, '$.ProductID') = 'VARCHAR' AND json_extract_string(j, '$.ProductID') = '') OR (json_type(j, '$.ProductID') = 'BOOLEAN' AND json_extract_string(j, '$.ProductID') = 'false') OR (json_type(j, '$.ProductID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.ProductID') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (NOT coalesce(json_type(j, '$.ProductName') IS NULL OR json_type(j, '$.ProductName') = 'NULL' OR (json_type(j, '$.ProductName') = 'VARCHAR' AND json_extract_string(j, '$.ProductName') = '') OR (json_type(j, '$.ProductName') = 'BOOLEAN' AND json_extract_string(j, '$.ProductName') = 'false') OR (json_type(j, '$.ProductName') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.ProductName') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (NOT coalesce(json_type(j, '$.PricePerItem') IS NULL OR json_type(j, '$.PricePerItem') = 'NULL' OR (json_type(j, '$.PricePerItem') = 'VARCHAR' AND json_extract_string(j, '$.PricePerItem') = '') OR (json_type(j, '$.PricePerItem') = 'BOOLEAN' AND json_extract_string(j, '$.PricePerItem') = 'false') OR (json_type(j, '$.PricePerItem') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.PricePerItem') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (NOT coalesce(json_type(j, '$.Quantity') IS NULL OR json_type(j, '$.Quantity') = 'NULL' OR (json_type(j, '$.Quantity') = 'VARCHAR' AND json_extract_string(j, '$.Quantity') = '') OR (json_type(j, '$.Quantity') = 'BOOLEAN' AND json_extract_string(j, '$.Quantity') = 'false') OR (json_type(j, '$.Quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.Quantity') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (NOT coalesce(json_type(j, '$.SubTotal') IS NULL OR json_type(j, '$.SubTotal') = 'NULL' OR (json_type(j, '$.SubTotal') = 'VARCHAR' AND json_extract_string(j, '$.SubTotal') = '') OR (json_type(j, '$.SubTotal') = 'BOOLEAN' AND json_extract_string(j, '$.SubTotal') = 'false') OR (json_type(j, '$.SubTotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.SubTotal') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (((json_type(j, '$.OrderID') IS NULL OR json_type(j, '$.OrderID') = 'NULL') OR (CASE WHEN (json_type(j, '$.OrderID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.OrderID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.OrderID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.OrderID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.OrderID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.OrderID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.OrderID') AS BIGINT) END) IS NOT NULL) AND ((json_type(j, '$.ProductID') IS NULL OR json_type(j, '$.ProductID') = 'NULL') OR (CASE WHEN (json_type(j, '$.ProductID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.ProductID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.ProductID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.ProductID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.ProductID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ProductID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.ProductID') AS BIGINT) END) IS NOT NULL) AND ((json_type(j, '$.ProductName') IS NULL OR json_type(j, '$.ProductName') = 'NULL') OR (CASE WHEN json_type(j, '$.ProductName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ProductName') END) IS NOT NULL) AND ((json_type(j, '$.ProductDescription') IS NULL OR json_type(j, '$.ProductDescription') = 'NULL') OR (CASE WHEN json_type(j, '$.ProductDescription') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ProductDescription') END) IS NOT NULL) AND ((json_type(j, '$.PricePerItem') IS NULL OR json_type(j, '$.PricePerItem') = 'NULL') OR (CASE WHEN json_type(j, '$.PricePerItem') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.PricePerItem') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) WHEN json_type(j, '$.PricePerItem') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.PricePerItem')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.PricePerItem')) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END) IS NOT NULL) AND ((json_type(j, '$.Quantity') IS NULL OR json_type(j, '$.Quantity') = 'NULL') OR (CASE WHEN (json_type(j, '$.Quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.Quantity') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.Quantity') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.Quantity') AS DOUBLE) AS INTEGER) WHEN json_type(j, '$.Quantity') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.Quantity'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.Quantity') AS INTEGER) END) IS NOT NULL) AND ((json_type(j, '$.SubTotal') IS NULL OR json_type(j, '$.SubTotal') = 'NULL') OR (CASE WHEN json_type(j, '$.SubTotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.SubTotal') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) WHEN json_type(j, '$.SubTotal') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.SubTotal')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.SubTotal')) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END) IS NOT NULL) AND ((json_type(j, '$.ItemStatus') IS NULL OR json_type(j, '$.ItemStatus') = 'NULL') OR (CASE WHEN json_type(j, '$.ItemStatus') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ItemStatus') END) IS NOT NULL) AND ((json_type(j, '$.ShippingTrackerNumber') IS NULL OR json_type(j, '$.ShippingTrackerNumber') = 'NULL') OR (CASE WHEN json_type(j, '$.ShippingTrackerNumber') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ShippingTrackerNumber') END) IS NOT NULL)) THEN 'bad_value' END AS reason,
           CASE WHEN NOT (json_type(j, '$.OrderID') IS NULL OR json_type(j, '$.OrderID') = 'NULL') THEN CASE WHEN (json_type(j, '$.OrderID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.OrderID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.OrderID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.OrderID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.OrderID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.OrderID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.OrderID') AS BIGINT) END END AS OrderID, CASE WHEN NOT (json_type(j, '$.ProductID') IS NULL OR json_type(j, '$.ProductID') = 'NULL') THEN CASE WHEN (json_type(j, '$.ProductID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.ProductID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.ProductID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.ProductID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.ProductID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ProductID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.ProductID') AS BIGINT) END END AS ProductID, CASE WHEN NOT (json_type(j, '$.ProductName') IS NULL OR json_type(j, '$.ProductName') = 'NULL') THEN CASE WHEN json_type(j, '$.ProductName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ProductName') END END AS ProductName, CASE WHEN NOT (json_type(j, '$.ProductDescription') IS NULL OR json_type(j, '$.ProductDescription') = 'NULL') THEN CASE WHEN json_type(j, '$.ProductDescription') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ProductDescription') END END AS ProductDescription, CASE WHEN NOT (json_type(j, '$.PricePerItem') IS NULL OR json_type(j, '$.PricePerItem') = 'NULL') THEN CASE WHEN json_type(j, '$.PricePerItem') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.PricePerItem') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) WHEN json_type(j, '$.PricePerItem') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.PricePerItem')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.PricePerItem')) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END END AS PricePerItem, CASE WHEN NOT (json_type(j, '$.Quantity') IS NULL OR json_type(j, '$.Quantity') = 'NULL') THEN CASE WHEN (json_type(j, '$.Quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.Quantity') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.Quantity') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.Quantity') AS DOUBLE) AS INTEGER) WHEN json_type(j, '$.Quantity') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.Quantity'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.Quantity') AS INTEGER) END END AS Quantity, CASE WHEN NOT (json_type(j, '$.SubTotal') IS NULL OR json_type(j, '$.SubTotal') = 'NULL') THEN CASE WHEN json_type(j, '$.SubTotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.SubTotal') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) WHEN json_type(j, '$.SubTotal') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.SubTotal')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.SubTotal')) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END END AS SubTotal, CASE WHEN NOT (json_type(j, '$.ItemStatus') IS NULL OR json_type(j, '$.ItemStatus') = 'NULL') THEN CASE WHEN json_type(j, '$.ItemStatus') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ItemStatus') END END AS ItemStatus, CASE WHEN NOT (json_type(j, '$.ShippingTrackerNumber') IS NULL OR json_type(j, '$.ShippingTrackerNumber') = 'NULL') THEN CASE WHEN json_type(j, '$.ShippingTrackerNumber') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ShippingTrackerNumber') END END AS ShippingTrackerNumber
    FROM b
)
SELECT request_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'invalid' END AS status, reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT coalesce(max(ItemId), 0) FROM order_items)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS BIGINT) AS ItemId,
       CASE WHEN reason IS NULL THEN OrderID END AS OrderID, CASE WHEN reason IS NULL THEN ProductID END AS ProductID, CASE WHEN reason IS NULL THEN ProductName END AS ProductName, CASE WHEN reason IS NULL THEN ProductDescription END AS ProductDescription, CASE WHEN reason IS NULL THEN PricePerItem END AS PricePerItem, CASE WHEN reason IS NULL THEN Quantity END AS Quantity, CASE WHEN reason IS NULL THEN SubTotal END AS SubTotal, CASE WHEN reason IS NULL THEN ItemStatus END AS ItemStatus, CASE WHEN reason IS NULL THEN ShippingTrackerNumber END AS ShippingTrackerNumber, CASE WHEN reason IS NULL THEN CreatedAt END AS CreatedAt
FROM (SELECT *, request_ts AS CreatedAt FROM v)
