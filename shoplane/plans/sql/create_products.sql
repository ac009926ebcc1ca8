-- Product creations: zero prices allowed, flags default to true, category checked last.
WITH reqs AS (
    SELECT DISTINCT request_id, request_ts, route, CASE WHEN json_valid(body) THEN body END AS body
    FROM api_request WHERE route IN ('POST /api/products')
), b AS (
    SELECT request_id, request_ts, route,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
    FROM reqs
), v AS (
    SELECT request_id, request_ts, route, 
           CASE WHEN j IS NULL THEN 'malformed_body' WHEN NOT (NOT coalesce(json_type(j, '$.CategoryID') IS NULL OR json_type(j, '$.CategoryID') = 'NULL' OR (json_type(j, '$.CategoryID') = 'VARCHAR' AND json_extract_string(j, '$.CategoryID') = '') OR (json_type(j, '$.CategoryID') = 'BOOLEAN' AND json_extract_string(j, '$.CategoryID') = 'false') OR (json_type(j, '$.CategoryID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (NOT coalesce(json_type(j, '$.ProductName') IS NULL OR json_type(j, '$.ProductName') = 'NULL' OR (json_type(j, '$.ProductName') = 'VARCHAR' AND json_extract_string(j, '$.ProductName') = '') OR (json_type(j, '$.ProductName') = 'BOOLEAN' AND json_extract_string(j, '$.ProductName') = 'false') OR (json_type(j, '$.ProductName') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.ProductName') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN (json_type(j, '$.Price') IS NULL OR json_type(j, '$.Price') = 'NULL') THEN 'missing_field' WHEN (json_type(j, '$.StockQuantity') IS NULL OR json_type(j, '$.StockQuantity') = 'NULL') THEN 'missing_field' WHEN NOT (((json_type(j, '$.CategoryID') IS NULL OR json_type(j, '$.CategoryID') = 'NULL') OR (CASE WHEN (json_type(j, '$.CategoryID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.CategoryID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.CategoryID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.CategoryID') AS BIGINT) END) IS NOT NULL) AND ((json_type(j, '$.ProductName') IS NULL OR json_type(j, '$.ProductName') = 'NULL') OR (CASE WHEN json_type(j, '$.ProductName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ProductName') END) IS NOT NULL) AND (NOT (NOT coalesce(json_type(j, '$.ProductDescription') IS NULL OR json_type(j, '$.ProductDescription') = 'NULL' OR (json_type(j, '$.ProductDescription') = 'VARCHAR' AND json_extract_string(j, '$.ProductDescription') = '') OR (json_type(j, '$.ProductDescription') = 'BOOLEAN' AND json_extract_string(j, '$.ProductDescription') = 'false') OR (json_type(j, '$.ProductDescription') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.ProductDescription') AS DOUBLE) = 0), false)) OR ((json_type(j, '$.ProductDescription') IS NULL OR json_type(j, '$.ProductDescription') = 'NULL') OR (CASE WHEN json_type(j, '$.ProductDescription') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ProductDescription') END) IS NOT NULL)) AND ((json_type(j, '$.Price') IS NULL OR json_type(j, '$.Price') = 'NULL') OR (CASE WHEN json_type(j, '$.Price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.Price') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) WHEN json_type(j, '$.Price') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.Price')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.Price')) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END) IS NOT NULL) AND (NOT (NOT coalesce(json_type(j, '$.BrandID') IS NULL OR json_type(j, '$.BrandID') = 'NULL' OR (json_type(j, '$.BrandID') = 'VARCHAR' AND json_extract_string(j, '$.BrandID') = '') OR (json_type(j, '$.BrandID') = 'BOOLEAN' AND json_extract_string(j, '$.BrandID') = 'false') OR (json_type(j, '$.BrandID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.BrandID') AS DOUBLE) = 0), false)) OR ((json_type(j, '$.BrandID') IS NULL OR json_type(j, '$.BrandID') = 'NULL') OR (CASE WHEN (json_type(j, '$.BrandID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.BrandID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.BrandID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.BrandID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.BrandID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.BrandID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.BrandID') AS BIGINT) END) IS NOT NULL)) AND (NOT (NOT coalesce(json_type(j, '$.TypeID') IS NULL OR json_type(j, '$.TypeID') = 'NULL' OR (json_type(j, '$.TypeID') = 'VARCHAR' AND json_extract_string(j, '$.TypeID') = '') OR (json_type(j, '$.TypeID') = 'BOOLEAN' AND json_extract_string(j, '$.TypeID') = 'false') OR (json_type(j, '$.TypeID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.TypeID') AS DOUBLE) = 0), false)) OR ((json_type(j, '$.TypeID') IS NULL OR json_type(j, '$.TypeID') = 'NULL') OR (CASE WHEN (json_type(j, '$.TypeID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.TypeID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.TypeID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.TypeID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.TypeID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.TypeID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.TypeID') AS BIGINT) END) IS NOT NULL)) AND (NOT (NOT coalesce(json_type(j, '$.Dimensions') IS NULL OR json_type(j, '$.Dimensions') = 'NULL' OR (json_type(j, '$.Dimensions') = 'VARCHAR' AND json_extract_string(j, '$.Dimensions') = '') OR (json_type(j, '$.Dimensions') = 'BOOLEAN' AND json_extract_string(j, '$.Dimensions') = 'false') OR (json_type(j, '$.Dimensions') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.Dimensions') AS DOUBLE) = 0), false)) OR ((json_type(j, '$.Dimensions') IS NULL OR json_type(j, '$.Dimensions') = 'NULL') OR (CASE WHEN json_type(j, '$.Dimensions') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Dimensions') END) IS NOT NULL)) AND (NOT (NOT coalesce(json_type(j, '$.Weight') IS NULL OR json_type(j, '$.Weight') = 'NULL' OR (json_type(j, '$.Weight') = 'VARCHAR' AND json_extract_string(j, '$.Weight') = '') OR (json_type(j, '$.Weight') = 'BOOLEAN' AND json_extract_string(j, '$.Weight') = 'false') OR (json_type(j, '$.Weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.Weight') AS DOUBLE) = 0), false)) OR ((json_type(j, '$.Weight') IS NULL OR json_type(j, '$.Weight') = 'NULL') OR (CASE WHEN json_type(j, '$.Weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.Weight') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) WHEN json_type(j, '$.Weight') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.Weight')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.Weight')) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END) IS NOT NULL)) AND ((json_type(j, '$.IsAvailable') IS NULL OR json_type(j, '$.IsAvailable') = 'NULL') OR (CASE WHEN json_type(j, '$.IsAvailable') = 'BOOLEAN' THEN json_extract_string(j, '$.IsAvailable') = 'true' WHEN json_type(j, '$.IsAvailable') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.IsAvailable') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.IsAvailable') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$.IsAvailable') AS DOUBLE) <> 0 END) IS NOT NULL) AND ((json_type(j, '$.IsBestSeller') IS NULL OR json_type(j, '$.IsBestSeller') = 'NULL') OR (CASE WHEN json_type(j, '$.IsBestSeller') = 'BOOLEAN' THEN json_extract_string(j, '$.IsBestSeller') = 'true' WHEN json_type(j, '$.IsBestSeller') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.IsBestSeller') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.IsBestSeller') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$.IsBestSeller') AS DOUBLE) <> 0 END) IS NOT NULL) AND ((json_type(j, '$.StockQuantity') IS NULL OR json_type(j, '$.StockQuantity') = 'NULL') OR (CASE WHEN (json_type(j, '$.StockQuantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.StockQuantity') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.StockQuantity') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.StockQuantity') AS DOUBLE) AS INTEGER) WHEN json_type(j, '$.StockQuantity') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.StockQuantity'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.StockQuantity') AS INTEGER) END) IS NOT NULL)) THEN 'bad_value' END AS reason,
           CASE WHEN NOT (json_type(j, '$.CategoryID') IS NULL OR json_type(j, '$.CategoryID') = 'NULL') THEN CASE WHEN (json_type(j, '$.CategoryID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.CategoryID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.CategoryID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.CategoryID') AS BIGINT) END END AS CategoryID, CASE WHEN NOT (json_type(j, '$.ProductName') IS NULL OR json_type(j, '$.ProductName') = 'NULL') THEN CASE WHEN json_type(j, '$.ProductName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ProductName') END END AS ProductName, CASE WHEN NOT coalesce(json_type(j, '$.ProductDescription') IS NULL OR json_type(j, '$.ProductDescription') = 'NULL' OR (json_type(j, '$.ProductDescription') = 'VARCHAR' AND json_extract_string(j, '$.ProductDescription') = '') OR (json_type(j, '$.ProductDescription') = 'BOOLEAN' AND json_extract_string(j, '$.ProductDescription') = 'false') OR (json_type(j, '$.ProductDescription') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.ProductDescription') AS DOUBLE) = 0), false) THEN CASE WHEN NOT (json_type(j, '$.ProductDescription') IS NULL OR json_type(j, '$.ProductDescription') = 'NULL') THEN CASE WHEN json_type(j, '$.ProductDescription') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ProductDescription') END END END AS ProductDescription, CASE WHEN NOT (json_type(j, '$.Price') IS NULL OR json_type(j, '$.Price') = 'NULL') THEN CASE WHEN json_type(j, '$.Price') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.Price') AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) WHEN json_type(j, '$.Price') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.Price')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.Price')) AS DECIMAL(38,10)), 2) AS DECIMAL(12,2)) END END AS Price, CASE WHEN NOT coalesce(json_type(j, '$.BrandID') IS NULL OR json_type(j, '$.BrandID') = 'NULL' OR (json_type(j, '$.BrandID') = 'VARCHAR' AND json_extract_string(j, '$.BrandID') = '') OR (json_type(j, '$.BrandID') = 'BOOLEAN' AND json_extract_string(j, '$.BrandID') = 'false') OR (json_type(j, '$.BrandID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.BrandID') AS DOUBLE) = 0), false) THEN CASE WHEN NOT (json_type(j, '$.BrandID') IS NULL OR json_type(j, '$.BrandID') = 'NULL') THEN CASE WHEN (json_type(j, '$.BrandID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.BrandID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.BrandID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.BrandID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.BrandID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.BrandID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.BrandID') AS BIGINT) END END END AS BrandID, CASE WHEN NOT coalesce(json_type(j, '$.TypeID') IS NULL OR json_type(j, '$.TypeID') = 'NULL' OR (json_type(j, '$.TypeID') = 'VARCHAR' AND json_extract_string(j, '$.TypeID') = '') OR (json_type(j, '$.TypeID') = 'BOOLEAN' AND json_extract_string(j, '$.TypeID') = 'false') OR (json_type(j, '$.TypeID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.TypeID') AS DOUBLE) = 0), false) THEN CASE WHEN NOT (json_type(j, '$.TypeID') IS NULL OR json_type(j, '$.TypeID') = 'NULL') THEN CASE WHEN (json_type(j, '$.TypeID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.TypeID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.TypeID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.TypeID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.TypeID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.TypeID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.TypeID') AS BIGINT) END END END AS TypeID, CASE WHEN NOT coalesce(json_type(j, '$.Dimensions') IS NULL OR json_type(j, '$.Dimensions') = 'NULL' OR (json_type(j, '$.Dimensions') = 'VARCHAR' AND json_extract_string(j, '$.Dimensions') = '') OR (json_type(j, '$.Dimensions') = 'BOOLEAN' AND json_extract_string(j, '$.Dimensions') = 'false') OR (json_type(j, '$.Dimensions') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.Dimensions') AS DOUBLE) = 0), false) THEN CASE WHEN NOT (json_type(j, '$.Dimensions') IS NULL OR json_type(j, '$.Dimensions') = 'NULL') THEN CASE WHEN json_type(j, '$.Dimensions') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Dimensions') END END END AS Dimensions, CASE WHEN NOT coalesce(json_type(j, '$.Weight') IS NULL OR json_type(j, '$.Weight') = 'NULL' OR (json_type(j, '$.Weight') = 'VARCHAR' AND json_extract_string(j, '$.Weight') = '') OR (json_type(j, '$.Weight') = 'BOOLEAN' AND json_extract_string(j, '$.Weight') = 'false') OR (json_type(j, '$.Weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.Weight') AS DOUBLE) = 0), false) THEN CASE WHEN NOT (json_type(j, '$.Weight') IS NULL OR json_type(j, '$.Weight') = 'NULL') THEN CASE WHEN json_type(j, '$.Weight') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN TRY_CAST(round(TRY_CAST(json_extract_string(j, '$.Weight') AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) WHEN json_type(j, '$.Weight') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(j, '$.Weight')), '-?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(j, '$.Weight')) AS DECIMAL(38,10)), 2) AS DECIMAL(10,2)) END END END AS Weight, CASE WHEN (json_type(j, '$.IsAvailable') IS NULL OR json_type(j, '$.IsAvailable') = 'NULL') THEN true ELSE CASE WHEN NOT (json_type(j, '$.IsAvailable') IS NULL OR json_type(j, '$.IsAvailable') = 'NULL') THEN CASE WHEN json_type(j, '$.IsAvailable') = 'BOOLEAN' THEN json_extract_string(j, '$.IsAvailable') = 'true' WHEN json_type(j, '$.IsAvailable') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.IsAvailable') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.IsAvailable') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$.IsAvailable') AS DOUBLE) <> 0 END END END AS IsAvailable, CASE WHEN (json_type(j, '$.IsBestSeller') IS NULL OR json_type(j, '$.IsBestSeller') = 'NULL') THEN true ELSE CASE WHEN NOT (json_type(j, '$.IsBestSeller') IS NULL OR json_type(j, '$.IsBestSeller') = 'NULL') THEN CASE WHEN json_type(j, '$.IsBestSeller') = 'BOOLEAN' THEN json_extract_string(j, '$.IsBestSeller') = 'true' WHEN json_type(j, '$.IsBestSeller') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.IsBestSeller') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.IsBestSeller') AS DOUBLE)) THEN TRY_CAST(json_extract_string(j, '$.IsBestSeller') AS DOUBLE) <> 0 END END END AS IsBestSeller, CASE WHEN NOT (json_type(j, '$.StockQuantity') IS NULL OR json_type(j, '$.StockQuantity') = 'NULL') THEN CASE WHEN (json_type(j, '$.StockQuantity') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.StockQuantity') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.StockQuantity') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.StockQuantity') AS DOUBLE) AS INTEGER) WHEN json_type(j, '$.StockQuantity') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.StockQuantity'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.StockQuantity') AS INTEGER) END END AS StockQuantity
    FROM b
), c AS (
    SELECT v.* REPLACE (coalesce(reason, CASE WHEN CategoryID NOT IN (SELECT CategoryId FROM category WHERE CategoryId IS NOT NULL) OR CategoryID IS NULL THEN 'unknown_category' END) AS reason)
    FROM v
)
SELECT request_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'invalid' END AS status, reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT coalesce(max(ProductId), 0) FROM product)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS BIGINT) AS ProductId,
       CASE WHEN reason IS NULL THEN CategoryID END AS CategoryID, CASE WHEN reason IS NULL THEN ProductName END AS ProductName, CASE WHEN reason IS NULL THEN ProductDescription END AS ProductDescription, CASE WHEN reason IS NULL THEN Price END AS Price, CASE WHEN reason IS NULL THEN BrandID END AS BrandID, CASE WHEN reason IS NULL THEN TypeID END AS TypeID, CASE WHEN reason IS NULL THEN Dimensions END AS Dimensions, CASE WHEN reason IS NULL THEN Weight END AS Weight, CASE WHEN reason IS NULL THEN IsAvailable END AS IsAvailable, CASE WHEN reason IS NULL THEN IsBestSeller END AS IsBestSeller, CASE WHEN reason IS NULL THEN StockQuantity END AS StockQuantity
FROM (SELECT * FROM c)
