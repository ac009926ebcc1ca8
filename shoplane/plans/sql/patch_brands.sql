-- Brands after renames; a patch without a non-empty name is rejected.
WITH reqs AS (
    SELECT DISTINCT request_id, request_ts, route, path_id, CASE WHEN json_valid(body) THEN body END AS body
    FROM api_request WHERE route IN ('PUT /api/brands/:id')
), b AS (
    SELECT request_id, request_ts, route,
           CASE WHEN regexp_full_match(trim(path_id, ' '), '[0-9]+') THEN TRY_CAST(trim(path_id, ' ') AS BIGINT) END AS k,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
    FROM reqs
), v AS (
    SELECT request_id, request_ts, route, k, j, CASE WHEN NOT (json_type(j, '$.BrandName') IS NULL OR json_type(j, '$.BrandName') = 'NULL') THEN CASE WHEN json_type(j, '$.BrandName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.BrandName') END END AS val_BrandName, json_type(j, '$.BrandName') IS NOT NULL AS has_BrandName FROM b
), applying AS (
    SELECT * FROM v WHERE j IS NOT NULL AND (json_type(j, '$.BrandName') IS NOT NULL) AND NOT ((json_type(j, '$.BrandName') IS NOT NULL AND NOT coalesce((((json_type(j, '$.BrandName') IS NULL OR json_type(j, '$.BrandName') = 'NULL') OR (CASE WHEN json_type(j, '$.BrandName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.BrandName') END) IS NOT NULL) AND json_type(j, '$.BrandName') = 'VARCHAR' AND json_extract_string(j, '$.BrandName') <> ''), false))) AND k IN (SELECT BrandId FROM product_brand WHERE BrandId IS NOT NULL)
), a AS (
    SELECT k, bool_or(has_BrandName) AS has_BrandName, arg_max_null(val_BrandName, request_id) FILTER (WHERE has_BrandName) AS val_BrandName, arg_max(request_ts, request_id) FILTER (WHERE route IN ('PUT /api/brands/:id')) AS stamp FROM applying GROUP BY k
)
SELECT t.BrandId, CASE WHEN coalesce(a.has_BrandName, false) THEN a.val_BrandName ELSE t.BrandName END AS BrandName, t.CreatedAt, coalesce(date_trunc('second', a.stamp), t.UpdatedAt) AS UpdatedAt
FROM product_brand t LEFT JOIN a ON a.k = t.BrandId
