-- Product types after updates in request order.
WITH reqs AS (
    SELECT DISTINCT request_id, request_ts, route, path_id, CASE WHEN json_valid(body) THEN body END AS body
    FROM api_request WHERE route IN ('PUT /api/types/:id')
), b AS (
    SELECT request_id, request_ts, route,
           CASE WHEN regexp_full_match(trim(path_id, ' '), '[0-9]+') THEN TRY_CAST(trim(path_id, ' ') AS BIGINT) END AS k,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
    FROM reqs
), v AS (
    SELECT request_id, request_ts, route, k, j, CASE WHEN NOT (json_type(j, '$.CategoryID') IS NULL OR json_type(j, '$.CategoryID') = 'NULL') THEN CASE WHEN (json_type(j, '$.CategoryID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.CategoryID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.CategoryID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.CategoryID') AS BIGINT) END END AS val_CategoryID, json_type(j, '$.CategoryID') IS NOT NULL AS has_CategoryID, CASE WHEN NOT (json_type(j, '$.TypeName') IS NULL OR json_type(j, '$.TypeName') = 'NULL') THEN CASE WHEN json_type(j, '$.TypeName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.TypeName') END END AS val_TypeName, json_type(j, '$.TypeName') IS NOT NULL AS has_TypeName FROM b
), applying AS (
    SELECT * FROM v WHERE j IS NOT NULL AND (json_type(j, '$.CategoryID') IS NOT NULL OR json_type(j, '$.TypeName') IS NOT NULL) AND NOT ((json_type(j, '$.CategoryID') IS NOT NULL AND NOT coalesce(((json_type(j, '$.CategoryID') IS NULL OR json_type(j, '$.CategoryID') = 'NULL') OR (CASE WHEN (json_type(j, '$.CategoryID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.CategoryID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.CategoryID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.CategoryID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.CategoryID') AS BIGINT) END) IS NOT NULL), false)) OR (json_type(j, '$.TypeName') IS NOT NULL AND NOT coalesce(((json_type(j, '$.TypeName') IS NULL OR json_type(j, '$.TypeName') = 'NULL') OR (CASE WHEN json_type(j, '$.TypeName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.TypeName') END) IS NOT NULL), false))) AND k IN (SELECT TypeId FROM product_type WHERE TypeId IS NOT NULL)
), a AS (
    SELECT k, bool_or(has_CategoryID) AS has_CategoryID, arg_max_null(val_CategoryID, request_id) FILTER (WHERE has_CategoryID) AS val_CategoryID, bool_or(has_TypeName) AS has_TypeName, arg_max_null(val_TypeName, request_id) FILTER (WHERE has_TypeName) AS val_TypeName, arg_max(request_ts, request_id) FILTER (WHERE route IN ('PUT /api/types/:id')) AS stamp FROM applying GROUP BY k
)
SELECT t.TypeId, CASE WHEN coalesce(a.has_CategoryID, false) THEN a.val_CategoryID ELSE t.CategoryID END AS CategoryID, CASE WHEN coalesce(a.has_TypeName, false) THEN a.val_TypeName ELSE t.TypeName END AS TypeName, t.CreatedAt, coalesce(date_trunc('second', a.stamp), t.UpdatedAt) AS UpdatedAt
FROM product_type t LEFT JOIN a ON a.k = t.TypeId
