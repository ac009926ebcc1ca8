-- Order lines after partial updates; nothing recomputed.
WITH reqs AS (
    SELECT DISTINCT request_id, request_ts, route, path_id, CASE WHEN json_valid(body) THEN body END AS body
    FROM api_request WHERE route IN ('PUT /api/order-items/:itemId')
), b AS (
    SELECT request_id, request_ts, route,
           CASE WHEN regexp_full_match(trim(path_id, ' '), '[0-9]+') THEN TRY_CAST(trim(path_id, ' ') AS BIGINT) END AS k,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
    FROM reqs
), v AS (
    SELECT request_id, request_ts, route, k, j, CASE WHEN NOT (json_type(j, '$.OrderID') IS NULL OR json_type(j, '$.OrderID') = 'NULL') THEN CASE WHEN (json_type(j, '$.OrderID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.OrderID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.OrderID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.OrderID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.OrderID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.OrderID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.OrderID') AS BIGINT) END END AS val_OrderID, json_type(j, '$.OrderID') IS NOT NULL AS has_OrderID, CASE WHEN NOT (json_type(j, '$.ProductID') IS NULL OR json_type(j, '$.ProductID') = 'NULL') THEN CASE WHEN (json_type(j, '$.ProductID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.ProductID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.ProductID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.ProductID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.ProductID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ProductID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.ProductID') AS BIGINT) END END AS val_ProductID, json_type(j, '$.ProductID') IS NOT NULL AS has_ProductID, CASE WHEN NOT (json_type(j, '$.ProductName') IS NULL OR json_type(j, '$.ProductName') = 'NULL') THEN CASE WHEN json_type(j, '$.ProductName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ProductName') END END AS val_ProductName, json_type(j, '$.ProductName') IS NOT NULL AS has_ProductName, CASE WHEN NOT (json_type(j, '$.ProductDescription') IS NULL OR json_type(j, '$.ProductDescription') = 'NULL') THEN CASE WHEN json_type(j, '$.ProductDescription') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ProductDescription') END END AS val_ProductDescription, json_type(j, '$.ProductDescription') IS NOT NULL AS has_ProductDescription, CASE WHEN NOT (json_type(j, '$.PricePerItem') IS NULL OR json_type(j, '$.PricePerItem') = 'NULL') THEN CASE WHEN json_type(j, '$.PricePerItem') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.PricePerItem') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) WHEN json_type(j, '$.PricePerItem') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.PricePerItem')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.PricePerItem')) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END END AS val_PricePerItem, json_type(j, '$.PricePerItem') IS NOT NULL AS has_PricePerItem, CASE WHEN NOT (json_type(j, '$.Quantity') IS NULL OR json_type(j, '$.Quantity') = 'NULL') THEN CASE WHEN (json_type(j, '$.Quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.Quantity') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.Quantity') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.Quantity') AS DOUBLE) AS INTEGER) WHEN json_type(j, '$.Quantity') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.Quantity'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.Quantity') AS INTEGER) END END AS val_Quantity, json_type(j, '$.Quantity') IS NOT NULL AS has_Quantity, CASE WHEN NOT (json_type(j, '$.SubTotal') IS NULL OR json_type(j, '$.SubTotal') = 'NULL') THEN CASE WHEN json_type(j, '$.SubTotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.SubTotal') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) WHEN json_type(j, '$.SubTotal') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.SubTotal')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.SubTotal')) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END END AS val_SubTotal, json_type(j, '$.SubTotal') IS NOT NULL AS has_SubTotal, CASE WHEN NOT (json_type(j, '$.ItemStatus') IS NULL OR json_type(j, '$.ItemStatus') = 'NULL') THEN CASE WHEN json_type(j, '$.ItemStatus') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ItemStatus') END END AS val_ItemStatus, json_type(j, '$.ItemStatus') IS NOT NULL AS has_ItemStatus, CASE WHEN NOT (json_type(j, '$.ShippingTrackerNumber') IS NULL OR json_type(j, '$.ShippingTrackerNumber') = 'NULL') THEN CASE WHEN json_type(j, '$.ShippingTrackerNumber') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ShippingTrackerNumber') END END AS val_ShippingTrackerNumber, json_type(j, '$.ShippingTrackerNumber') IS NOT NULL AS has_ShippingTrackerNumber FROM b
), applying AS (
    SELECT * FROM v WHERE j IS NOT NULL AND (json_type(j, '$.OrderID') IS NOT NULL OR json_type(j, '$.ProductID') IS NOT NULL OR json_type(j, '$.ProductName') IS NOT NULL OR json_type(j, '$.ProductDescription') IS NOT NULL OR json_type(j, '$.PricePerItem') IS NOT NULL OR json_type(j, '$.Quantity') IS NOT NULL OR json_type(j, '$.SubTotal') IS NOT NULL OR json_type(j, '$.ItemStatus') IS NOT NULL OR json_type(j, '$.ShippingTrackerNumber') IS NOT NULL) AND NOT ((json_type(j, '$.OrderID') IS NOT NULL AND NOT coalesce(((json_type(j, '$.OrderID') IS NULL OR json_type(j, '$.OrderID') = 'NULL') OR (CASE WHEN (json_type(j, '$.OrderID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.OrderID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.OrderID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.OrderID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.OrderID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.OrderID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.OrderID') AS BIGINT) END) IS NOT NULL), false)) OR (json_type(j, '$.ProductID') IS NOT NULL AND NOT coalesce(((json_type(j, '$.ProductID') IS NULL OR json_type(j, '$.ProductID') = 'NULL') OR (CASE WHEN (json_type(j, '$.ProductID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.ProductID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.ProductID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.ProductID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.ProductID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ProductID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.ProductID') AS BIGINT) END) IS NOT NULL), false)) OR (json_type(j, '$.ProductName') IS NOT NULL AND NOT coalesce(((json_type(j, '$.ProductName') IS NULL OR json_type(j, '$.ProductName') = 'NULL') OR (CASE WHEN json_type(j, '$.ProductName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ProductName') END) IS NOT NULL), false)) OR (json_type(j, '$.ProductDescription') IS NOT NULL AND NOT coalesce(((json_type(j, '$.ProductDescription') IS NULL OR json_type(j, '$.ProductDescription') = 'NULL') OR (CASE WHEN json_type(j, '$.ProductDescription') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ProductDescription') END) IS NOT NULL), false)) OR (json_type(j, '$.PricePerItem') IS NOT NULL AND NOT coalesce(((json_type(j, '$.PricePerItem') IS NULL OR json_type(j, '$.PricePerItem') = 'NULL') OR (CASE WHEN json_type(j, '$.PricePerItem') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.PricePerItem') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) WHEN json_type(j, '$.PricePerItem') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.PricePerItem')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.PricePerItem')) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END) IS NOT NULL), false)) OR (json_type(j, '$.Quantity') IS NOT NULL AND NOT coalesce(((json_type(j, '$.Quantity') IS NULL OR json_type(j, '$.Quantity') = 'NULL') OR (CASE WHEN (json_type(j, '$.Quantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.Quantity') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.Quantity') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.Quantity') AS DOUBLE) AS INTEGER) WHEN json_type(j, '$.Quantity') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.Quantity'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.Quantity') AS INTEGER) END) IS NOT NULL), false)) OR (json_type(j, '$.SubTotal') IS NOT NULL AND NOT coalesce(((json_type(j, '$.SubTotal') IS NULL OR json_type(j, '$.SubTotal') = 'NULL') OR (CASE WHEN json_type(j, '$.SubTotal') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.SubTotal') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) WHEN json_type(j, '$.SubTotal') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.SubTotal')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.SubTotal')) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END) IS NOT NULL), false)) OR (json_type(j, '$.ItemStatus') IS NOT NULL AND NOT coalesce(((json_type(j, '$.ItemStatus') IS NULL OR json_type(j, '$.ItemStatus') = 'NULL') OR (CASE WHEN json_type(j, '$.ItemStatus') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ItemStatus') END) IS NOT NULL), false)) OR (json_type(j, '$.ShippingTrackerNumber') IS NOT NULL AND NOT coalesce(((json_type(j, '$.ShippingTrackerNumber') IS NULL OR json_type(j, '$.ShippingTrackerNumber') = 'NULL') OR (CASE WHEN json_type(j, '$.ShippingTrackerNumber') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ShippingTrackerNumber') END) IS NOT NULL), false))) AND k IN (SELECT ItemId FROM order_items WHERE ItemId IS NOT NULL)
), a AS (
    SELECT k, bool_or(has_OrderID) AS has_OrderID, arg_max_null(val_OrderID, request_id) FILTER (WHERE has_OrderID) AS val_OrderID, bool_or(has_ProductID) AS has_ProductID, arg_max_null(val_ProductID, request_id) FILTER (WHERE has_ProductID) AS val_ProductID, bool_or(has_ProductName) AS has_ProductName, arg_max_null(val_ProductName, request_id) FILTER (WHERE has_ProductName) AS val_ProductName, bool_or(has_ProductDescription) AS has_ProductDescription, arg_max_null(val_ProductDescription, request_id) FILTER (WHERE has_ProductDescription) AS val_ProductDescription, bool_or(has_PricePerItem) AS has_PricePerItem, arg_max_null(val_PricePerItem, request_id) FILTER (WHERE has_PricePerItem) AS val_PricePerItem, bool_or(has_Quantity) AS has_Quantity, arg_max_null(val_Quantity, request_id) FILTER (WHERE has_Quantity) AS val_Quantity, bool_or(has_SubTotal) AS has_SubTotal, arg_max_null(val_SubTotal, request_id) FILTER (WHERE has_SubTotal) AS val_SubTotal, bool_or(has_ItemStatus) AS has_ItemStatus, arg_max_null(val_ItemStatus, request_id) FILTER (WHERE has_ItemStatus) AS val_ItemStatus, bool_or(has_ShippingTrackerNumber) AS has_ShippingTrackerNumber, arg_max_null(val_ShippingTrackerNumber, request_id) FILTER (WHERE has_ShippingTrackerNumber) AS val_ShippingTrackerNumber, arg_max(request_ts, request_id) FILTER (WHERE route IN ('PUT /api/order-items/:itemId')) AS stamp FROM applying GROUP BY k
)
SELECT t.ItemId, CASE WHEN coalesce(a.has_OrderID, false) THEN a.val_OrderID ELSE t.OrderID END AS OrderID, CASE WHEN coalesce(a.has_ProductID, false) THEN a.val_ProductID ELSE t.ProductID END AS ProductID, CASE WHEN coalesce(a.has_ProductName, false) THEN a.val_ProductName ELSE t.ProductName END AS ProductName, CASE WHEN coalesce(a.has_ProductDescription, false) THEN a.val_ProductDescription ELSE t.ProductDescription END AS ProductDescription, CASE WHEN coalesce(a.has_PricePerItem, false) THEN a.val_PricePerItem ELSE t.PricePerItem END AS PricePerItem, CASE WHEN coalesce(a.has_Quantity, false) THEN a.val_Quantity ELSE t.Quantity END AS Quantity, CASE WHEN coalesce(a.has_SubTotal, false) THEN a.val_SubTotal ELSE t.SubTotal END AS SubTotal, CASE WHEN coalesce(a.has_ItemStatus, false) THEN a.val_ItemStatus ELSE t.ItemStatus END AS ItemStatus, CASE WHEN coalesce(a.has_ShippingTrackerNumber, false) THEN a.val_ShippingTrackerNumber ELSE t.ShippingTrackerNumber END AS ShippingTrackerNumber, t.CreatedAt, coalesce(date_trunc('second', a.stamp), t.UpdatedAt) AS UpdatedAt
FROM order_items t LEFT JOIN a ON a.k = t.ItemId
