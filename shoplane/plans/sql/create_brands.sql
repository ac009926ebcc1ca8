-- Brand creations.
WITH reqs AS (
    SELECT DISTINCT request_id, request_ts, route, CASE WHEN json_valid(body) THEN body END AS body
    FROM api_request WHERE route IN ('POST /api/brands')
), b AS (
    SELECT request_id, request_ts, route,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
    FROM reqs
), v AS (
    SELECT request_id, request_ts, route, 
           CASE WHEN j IS NULL THEN 'malformed_body' WHEN NOT (NOT coalesce(json_type(j, '$.BrandName') IS NULL OR json_type(j, '$.BrandName') = 'NULL' OR (json_type(j, '$.BrandName') = 'VARCHAR' AND json_extract_string(j, '$.BrandName') = '') OR (json_type(j, '$.BrandName') = 'BOOLEAN' AND json_extract_string(j, '$.BrandName') = 'false') OR (json_type(j, '$.BrandName') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.BrandName') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (((json_type(j, '$.BrandName') IS NULL OR json_type(j, '$.BrandName') = 'NULL') OR (CASE WHEN json_type(j, '$.BrandName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.BrandName') END) IS NOT NULL)) THEN 'bad_value' END AS reason,
           CASE WHEN NOT (json_type(j, '$.BrandName') IS NULL OR json_type(j, '$.BrandName') = 'NULL') THEN CASE WHEN json_type(j, '$.BrandName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.BrandName') END END AS BrandName
    FROM b
)
SELECT request_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'invalid' END AS status, reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT coalesce(max(BrandId), 0) FROM product_brand)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS BIGINT) AS BrandId,
       CASE WHEN reason IS NULL THEN BrandName END AS BrandName
FROM (SELECT * FROM v)
