-- Product-type creations.
WITH reqs AS (
    SELECT DISTINCT request_id, request_ts, route, CASE WHEN json_valid(body) THEN body END AS body
    FROM api_request WHERE route IN ('POST /api/types')
), b AS (
    SELECT request_id, request_ts, route,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
    FROM reqs
), v AS (
    SELECT request_id, request_ts, route, 
           CASE WHEN j IS NULL THEN 'malformed_body' WHEN NOT (NOT coalesce(json_type(j, '$.CategoryID') IS NULL OR json_type(j, '$.CategoryID') = 'NULL' OR (json_type(j, '$.CategoryID') = 'VARCHAR' AND json_extract_string(j, '$.CategoryID') = '') OR (json_type(j, '$.CategoryID') = 'BOOLEAN' AND json_extract_string(j, '$.CategoryID') = 'false') OR (json_type(j, '$.CategoryID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (NOT coalesce(json_type(j, '$.TypeName') IS NULL OR json_type(j, '$.TypeName') = 'NULL' OR (json_type(j, '$.TypeName') = 'VARCHAR' AND json_extract_string(j, '$.TypeName') = '') OR (json_type(j, '$.TypeName') = 'BOOLEAN' AND json_extract_string(j, '$.TypeName') = 'false') OR (json_type(j, '$.TypeName') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.TypeName') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (((json_type(j, '$.CategoryID') IS NULL OR json_type(j, '$.CategoryID') = 'NULL') OR (CASE WHEN (json_type(j, '$.CategoryID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.CategoryID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.CategoryID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.CategoryID') AS BIGINT) END) IS NOT NULL) AND ((json_type(j, '$.TypeName') IS NULL OR json_type(j, '$.TypeName') = 'NULL') OR (CASE WHEN json_type(j, '$.TypeName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.TypeName') END) IS NOT NULL)) THEN 'bad_value' END AS reason,
           CASE WHEN NOT (json_type(j, '$.CategoryID') IS NULL OR json_type(j, '$.CategoryID') = 'NULL') THEN CASE WHEN (json_type(j, '$.CategoryID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.CategoryID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.CategoryID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.CategoryID') AS BIGINT) END END AS CategoryID, CASE WHEN NOT (json_type(j, '$.TypeName') IS NULL OR json_type(j, '$.TypeName') = 'NULL') THEN CASE WHEN json_type(j, '$.TypeName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.TypeName') END END AS TypeName
    FROM b
)
SELECT request_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'invalid' END AS status, reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT coalesce(max(TypeId), 0) FROM product_type)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS BIGINT) AS TypeId,
       CASE WHEN reason IS NULL THEN CategoryID END AS CategoryID, CASE WHEN reason IS NULL THEN TypeName END AS TypeName
FROM (SELECT * FROM v)
