-- Products after partial updates; moves to unknown categories do not apply.
WITH reqs AS (
    SELECT DISTINCT request_id, request_ts, route, path_id, CASE WHEN json_valid(body) THEN body END AS body
    FROM api_request WHERE route IN ('PUT /api/products/:productId')
), b AS (
    SELECT request_id, request_ts, route,
           CASE WHEN regexp_full_match(trim(path_id, ' '), '[0-9]+') THEN TRY_CAST(trim(path_id, ' ') AS BIGINT) END AS k,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
    FROM reqs
), v AS (
    SELECT request_id, request_ts, route, k, j, CASE WHEN NOT (json_type(j, '$.CategoryID') IS NULL OR json_type(j, '$.CategoryID') = 'NULL') THEN CASE WHEN (json_type(j, '$.CategoryID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.CategoryID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.CategoryID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.CategoryID') AS BIGINT) END END AS val_CategoryID, json_type(j, '$.CategoryID') IS NOT NULL AS has_CategoryID, CASE WHEN NOT (json_type(j, '$.ProductName') IS NULL OR json_type(j, '$.ProductName') = 'NULL') THEN CASE WHEN json_type(j, '$.ProductName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ProductName') END END AS val_ProductName, json_type(j, '$.ProductName') IS NOT NULL AS has_ProductName, CASE WHEN NOT (json_type(j, '$.ProductDescription') IS NULL OR json_type(j, '$.ProductDescription') = 'NULL') THEN CASE WHEN json_type(j, '$.ProductDescription') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ProductDescription') END END AS val_ProductDescription, json_type(j, '$.ProductDescription') IS NOT NULL AS has_ProductDescription, CASE WHEN NOT (json_type(j, '$.Price') IS NULL OR json_type(j, '$.Price') = 'NULL') THEN CASE WHEN json_type(j, '$.Price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.Price') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) WHEN json_type(j, '$.Price') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.Price')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.Price')) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END END AS val_Price, json_type(j, '$.Price') IS NOT NULL AS has_Price, CASE WHEN NOT (json_type(j, '$.BrandID') IS NULL OR json_type(j, '$.BrandID') = 'NULL') THEN CASE WHEN (json_type(j, '$.BrandID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.BrandID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.BrandID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.BrandID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.BrandID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.BrandID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.BrandID') AS BIGINT) END END AS val_BrandID, json_type(j, '$.BrandID') IS NOT NULL AS has_BrandID, CASE WHEN NOT (json_type(j, '$.TypeID') IS NULL OR json_type(j, '$.TypeID') = 'NULL') THEN CASE WHEN (json_type(j, '$.TypeID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.TypeID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.TypeID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.TypeID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.TypeID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.TypeID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.TypeID') AS BIGINT) END END AS val_TypeID, json_type(j, '$.TypeID') IS NOT NULL AS has_TypeID, CASE WHEN NOT (json_type(j, '$.Dimensions') IS NULL OR json_type(j, '$.Dimensions') = 'NULL') THEN CASE WHEN json_type(j, '$.Dimensions') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Dimensions') END END AS val_Dimensions, json_type(j, '$.Dimensions') IS NOT NULL AS has_Dimensions, CASE WHEN NOT (json_type(j, '$.Weight') IS NULL OR json_type(j, '$.Weight') = 'NULL') THEN CASE WHEN json_type(j, '$.Weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.Weight') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) WHEN json_type(j, '$.Weight') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.Weight')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.Weight')) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END END AS val_Weight, json_type(j, '$.Weight') IS NOT NULL AS has_Weight, CASE WHEN NOT (json_type(j, '$.IsAvailable') IS NULL OR json_type(j, '$.IsAvailable') = 'NULL') THEN CASE WHEN json_type(j, '$.IsAvailable') = 'BOOLEAN' THEN json_extract_string(j, '$.IsAvailable') = 'true' WHEN json_type(j, '$.IsAvailable') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.IsAvailable') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.IsAvailable') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$.IsAvailable') AS DOUBLE) <> 0 END END AS val_IsAvailable, json_type(j, '$.IsAvailable') IS NOT NULL AS has_IsAvailable, CASE WHEN NOT (json_type(j, '$.IsBestSeller') IS NULL OR json_type(j, '$.IsBestSeller') = 'NULL') THEN CASE WHEN json_type(j, '$.IsBestSeller') = 'BOOLEAN' THEN json_extract_string(j, '$.IsBestSeller') = 'true' WHEN json_type(j, '$.IsBestSeller') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.IsBestSeller') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.IsBestSeller') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$.IsBestSeller') AS DOUBLE) <> 0 END END AS val_IsBestSeller, json_type(j, '$.IsBestSeller') IS NOT NULL AS has_IsBestSeller, CASE WHEN NOT (json_type(j, '$.StockQuantity') IS NULL OR json_type(j, '$.StockQuantity') = 'NULL') THEN CASE WHEN (json_type(j, '$.StockQuantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.StockQuantity') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.StockQuantity') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.StockQuantity') AS DOUBLE) AS INTEGER) WHEN json_type(j, '$.StockQuantity') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.StockQuantity'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.StockQuantity') AS INTEGER) END END AS val_StockQuantity, json_type(j, '$.StockQuantity') IS NOT NULL AS has_StockQuantity FROM b
), applying AS (
    SELECT * FROM v WHERE j IS NOT NULL AND (json_type(j, '$.CategoryID') IS NOT NULL OR json_type(j, '$.ProductName') IS NOT NULL OR json_type(j, '$.ProductDescription') IS NOT NULL OR json_type(j, '$.Price') IS NOT NULL OR json_type(j, '$.BrandID') IS NOT NULL OR json_type(j, '$.TypeID') IS NOT NULL OR json_type(j, '$.Dimensions') IS NOT NULL OR json_type(j, '$.Weight') IS NOT NULL OR json_type(j, '$.IsAvailable') IS NOT NULL OR json_type(j, '$.IsBestSeller') IS NOT NULL OR json_type(j, '$.StockQuantity') IS NOT NULL) AND NOT ((json_type(j, '$.CategoryID') IS NOT NULL AND NOT coalesce(((json_type(j, '$.CategoryID') IS NULL OR json_type(j, '$.CategoryID') = 'NULL') OR (CASE WHEN (json_type(j, '$.CategoryID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.CategoryID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.CategoryID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.CategoryID') AS BIGINT) END) IS NOT NULL), false)) OR (json_type(j, '$.ProductName') IS NOT NULL AND NOT coalesce(((json_type(j, '$.ProductName') IS NULL OR json_type(j, '$.ProductName') = 'NULL') OR (CASE WHEN json_type(j, '$.ProductName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ProductName') END) IS NOT NULL), false)) OR (json_type(j, '$.ProductDescription') IS NOT NULL AND NOT coalesce(((json_type(j, '$.ProductDescription') IS NULL OR json_type(j, '$.ProductDescription') = 'NULL') OR (CASE WHEN json_type(j, '$.ProductDescription') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ProductDescription') END) IS NOT NULL), false)) OR (json_type(j, '$.Price') IS NOT NULL AND NOT coalesce(((json_type(j, '$.Price') IS NULL OR json_type(j, '$.Price') = 'NULL') OR (CASE WHEN json_type(j, '$.Price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.Price') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) WHEN json_type(j, '$.Price') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.Price')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.Price')) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END) IS NOT NULL), false)) OR (json_type(j, '$.BrandID') IS NOT NULL AND NOT coalesce(((json_type(j, '$.BrandID') IS NULL OR json_type(j, '$.BrandID') = 'NULL') OR (CASE WHEN (json_type(j, '$.BrandID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.BrandID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.BrandID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.BrandID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.BrandID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.BrandID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.BrandID') AS BIGINT) END) IS NOT NULL), false)) OR (json_type(j, '$.TypeID') IS NOT NULL AND NOT coalesce(((json_type(j, '$.TypeID') IS NULL OR json_type(j, '$.TypeID') = 'NULL') OR (CASE WHEN (json_type(j, '$.TypeID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.TypeID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.TypeID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.TypeID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.TypeID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.TypeID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.TypeID') AS BIGINT) END) IS NOT NULL), false)) OR (json_type(j, '$.Dimensions') IS NOT NULL AND NOT coalesce(((json_type(j, '$.Dimensions') IS NULL OR json_type(j, '$.Dimensions') = 'NULL') OR (CASE WHEN json_type(j, '$.Dimensions') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Dimensions') END) IS NOT NULL), false)) OR (json_type(j, '$.Weight') IS NOT NULL AND NOT coalesce(((json_type(j, '$.Weight') IS NULL OR json_type(j, '$.Weight') = 'NULL') OR (CASE WHEN json_type(j, '$.Weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.Weight') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) WHEN json_type(j, '$.Weight') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.Weight')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.Weight')) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END) IS NOT NULL), false)) OR (json_type(j, '$.IsAvailable') IS NOT NULL AND NOT coalesce(((json_type(j, '$.IsAvailable') IS NULL OR json_type(j, '$.IsAvailable') = 'NULL') OR (CASE WHEN json_type(j, '$.IsAvailable') = 'BOOLEAN' THEN json_extract_string(j, '$.IsAvailable') = 'true' WHEN json_type(j, '$.IsAvailable') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.IsAvailable') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.IsAvailable') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$.IsAvailable') AS DOUBLE) <> 0 END) IS NOT NULL), false)) OR (json_type(j, '$.IsBestSeller') IS NOT NULL AND NOT coalesce(((json_type(j, '$.IsBestSeller') IS NULL OR json_type(j, '$.IsBestSeller') = 'NULL') OR (CASE WHEN json_type(j, '$.IsBestSeller') = 'BOOLEAN' THEN json_extract_string(j, '$.IsBestSeller') = 'true' WHEN json_type(j, '$.IsBestSeller') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.IsBestSeller') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.IsBestSeller') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$.IsBestSeller') AS DOUBLE) <> 0 END) IS NOT NULL), false)) OR (json_type(j, '$.StockQuantity') IS NOT NULL AND NOT coalesce(((json_type(j, '$.StockQuantity') IS NULL OR json_type(j, '$.StockQuantity') = 'NULL') OR (CASE WHEN (json_type(j, '$.StockQuantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.StockQuantity') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.StockQuantity') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.StockQuantity') AS DOUBLE) AS INTEGER) WHEN json_type(j, '$.StockQuantity') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.StockQuantity'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.StockQuantity') AS INTEGER) END) IS NOT NULL), false))) AND (val_CategoryID IS NULL OR val_CategoryID IN (SELECT CategoryId FROM category WHERE CategoryId IS NOT NULL)) AND k IN (SELECT ProductId FROM product WHERE ProductId IS NOT NULL)
), a AS (
    SELECT k, bool_or(has_CategoryID) AS has_CategoryID, arg_max_null(val_CategoryID, request_id) FILTER (WHERE has_CategoryID) AS val_CategoryID, bool_or(has_ProductName) AS has_ProductName, arg_max_null(val_ProductName, request_id) FILTER (WHERE has_ProductName) AS val_ProductName, bool_or(has_ProductDescription) AS has_ProductDescription, arg_max_null(val_ProductDescription, request_id) FILTER (WHERE has_ProductDescription) AS val_ProductDescription, bool_or(has_Price) AS has_Price, arg_max_null(val_Price, request_id) FILTER (WHERE has_Price) AS val_Price, bool_or(has_BrandID) AS has_BrandID, arg_max_null(val_BrandID, request_id) FILTER (WHERE has_BrandID) AS val_BrandID, bool_or(has_TypeID) AS has_TypeID, arg_max_null(val_TypeID, request_id) FILTER (WHERE has_TypeID) AS val_TypeID, bool_or(has_Dimensions) AS has_Dimensions, arg_max_null(val_Dimensions, request_id) FILTER (WHERE has_Dimensions) AS val_Dimensions, bool_or(has_Weight) AS has_Weight, arg_max_null(val_Weight, request_id) FILTER (WHERE has_Weight) AS val_Weight, bool_or(has_IsAvailable) AS has_IsAvailable, arg_max_null(val_IsAvailable, request_id) FILTER (WHERE has_IsAvailable) AS val_IsAvailable, bool_or(has_IsBestSeller) AS has_IsBestSeller, arg_max_null(val_IsBestSeller, request_id) FILTER (WHERE has_IsBestSeller) AS val_IsBestSeller, bool_or(has_StockQuantity) AS has_StockQuantity, arg_max_null(val_StockQuantity, request_id) FILTER (WHERE has_StockQuantity) AS val_StockQuantity FROM applying GROUP BY k
)
SELECT t.ProductId, CASE WHEN coalesce(a.has_CategoryID, false) THEN a.val_CategoryID ELSE t.CategoryID END AS CategoryID, CASE WHEN coalesce(a.has_ProductName, false) THEN a.val_ProductName ELSE t.ProductName END AS ProductName, CASE WHEN coalesce(a.has_ProductDescription, false) THEN a.val_ProductDescription ELSE t.ProductDescription END AS ProductDescription, CASE WHEN coalesce(a.has_Price, false) THEN a.val_Price ELSE t.Price END AS Price, CASE WHEN coalesce(a.has_BrandID, false) THEN a.val_BrandID ELSE t.BrandID END AS BrandID, CASE WHEN coalesce(a.has_TypeID, false) THEN a.val_TypeID ELSE t.TypeID END AS TypeID, CASE WHEN coalesce(a.has_Dimensions, false) THEN a.val_Dimensions ELSE t.Dimensions END AS Dimensions, CASE WHEN coalesce(a.has_Weight, false) THEN a.val_Weight ELSE t.Weight END AS Weight, CASE WHEN coalesce(a.has_IsAvailable, false) THEN a.val_IsAvailable ELSE t.IsAvailable END AS IsAvailable, CASE WHEN coalesce(a.has_IsBestSeller, false) THEN a.val_IsBestSeller ELSE t.IsBestSeller END AS IsBestSeller, CASE WHEN coalesce(a.has_StockQuantity, false) THEN a.val_StockQuantity ELSE t.StockQuantity END AS StockQuantity, t.CreatedAt, t.UpdatedAt
FROM product t LEFT JOIN a ON a.k = t.ProductId
