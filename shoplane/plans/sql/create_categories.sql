-- Category creations from both routes; the second requires a Description and stores a falsy Image or parent as NULL.
WITH reqs AS (
    SELECT DISTINCT request_id, request_ts, route, CASE WHEN json_valid(body) THEN body END AS body
    FROM api_request WHERE route IN ('POST /api/categories', 'POST /api/categoriess')
), b AS (
    SELECT request_id, request_ts, route,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
    FROM reqs
), v AS (
    SELECT request_id, CASE WHEN route = 'POST /api/categoriess' THEN 'strict' ELSE 'plain' END AS variant,
           CASE WHEN j IS NULL THEN 'malformed_body'
                WHEN NOT (NOT coalesce(json_type(j, '$.Name') IS NULL OR json_type(j, '$.Name') = 'NULL' OR (json_type(j, '$.Name') = 'VARCHAR' AND json_extract_string(j, '$.Name') = '') OR (json_type(j, '$.Name') = 'BOOLEAN' AND json_extract_string(j, '$.Name') = 'false') OR (json_type(j, '$.Name') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.Name') AS DOUBLE) = 0), false)) THEN 'missing_field'
                WHEN route = 'POST /api/categoriess' AND NOT (NOT coalesce(json_type(j, '$.Description') IS NULL OR json_type(j, '$.Description') = 'NULL' OR (json_type(j, '$.Description') = 'VARCHAR' AND json_extract_string(j, '$.Description') = '') OR (json_type(j, '$.Description') = 'BOOLEAN' AND json_extract_string(j, '$.Description') = 'false') OR (json_type(j, '$.Description') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.Description') AS DOUBLE) = 0), false)) THEN 'missing_field'
                WHEN NOT (((json_type(j, '$.Name') IS NULL OR json_type(j, '$.Name') = 'NULL') OR (CASE WHEN json_type(j, '$.Name') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Name') END) IS NOT NULL) AND ((json_type(j, '$.Description') IS NULL OR json_type(j, '$.Description') = 'NULL') OR (CASE WHEN json_type(j, '$.Description') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Description') END) IS NOT NULL) AND ((route = 'POST /api/categoriess' AND NOT (NOT coalesce(json_type(j, '$.Image') IS NULL OR json_type(j, '$.Image') = 'NULL' OR (json_type(j, '$.Image') = 'VARCHAR' AND json_extract_string(j, '$.Image') = '') OR (json_type(j, '$.Image') = 'BOOLEAN' AND json_extract_string(j, '$.Image') = 'false') OR (json_type(j, '$.Image') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.Image') AS DOUBLE) = 0), false))) OR ((json_type(j, '$.Image') IS NULL OR json_type(j, '$.Image') = 'NULL') OR (CASE WHEN json_type(j, '$.Image') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Image') END) IS NOT NULL)) AND ((route = 'POST /api/categoriess' AND NOT (NOT coalesce(json_type(j, '$.ParentCategoryId') IS NULL OR json_type(j, '$.ParentCategoryId') = 'NULL' OR (json_type(j, '$.ParentCategoryId') = 'VARCHAR' AND json_extract_string(j, '$.ParentCategoryId') = '') OR (json_type(j, '$.ParentCategoryId') = 'BOOLEAN' AND json_extract_string(j, '$.ParentCategoryId') = 'false') OR (json_type(j, '$.ParentCategoryId') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.ParentCategoryId') AS DOUBLE) = 0), false))) OR ((json_type(j, '$.ParentCategoryId') IS NULL OR json_type(j, '$.ParentCategoryId') = 'NULL') OR (CASE WHEN (json_type(j, '$.ParentCategoryId') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.ParentCategoryId') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.ParentCategoryId') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.ParentCategoryId') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.ParentCategoryId') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ParentCategoryId'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.ParentCategoryId') AS BIGINT) END) IS NOT NULL))) THEN 'bad_value' END AS reason,
           CASE WHEN NOT (json_type(j, '$.Name') IS NULL OR json_type(j, '$.Name') = 'NULL') THEN CASE WHEN json_type(j, '$.Name') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Name') END END AS Name,
           CASE WHEN NOT (json_type(j, '$.Description') IS NULL OR json_type(j, '$.Description') = 'NULL') THEN CASE WHEN json_type(j, '$.Description') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Description') END END AS Description,
           CASE WHEN NOT (json_type(j, '$.Image') IS NULL OR json_type(j, '$.Image') = 'NULL') THEN CASE WHEN route = 'POST /api/categoriess' AND NOT (NOT coalesce(json_type(j, '$.Image') IS NULL OR json_type(j, '$.Image') = 'NULL' OR (json_type(j, '$.Image') = 'VARCHAR' AND json_extract_string(j, '$.Image') = '') OR (json_type(j, '$.Image') = 'BOOLEAN' AND json_extract_string(j, '$.Image') = 'false') OR (json_type(j, '$.Image') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.Image') AS DOUBLE) = 0), false)) THEN NULL ELSE CASE WHEN json_type(j, '$.Image') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Image') END END END AS Image,
           CASE WHEN NOT (json_type(j, '$.ParentCategoryId') IS NULL OR json_type(j, '$.ParentCategoryId') = 'NULL') THEN CASE WHEN route = 'POST /api/categoriess' AND NOT (NOT coalesce(json_type(j, '$.ParentCategoryId') IS NULL OR json_type(j, '$.ParentCategoryId') = 'NULL' OR (json_type(j, '$.ParentCategoryId') = 'VARCHAR' AND json_extract_string(j, '$.ParentCategoryId') = '') OR (json_type(j, '$.ParentCategoryId') = 'BOOLEAN' AND json_extract_string(j, '$.ParentCategoryId') = 'false') OR (json_type(j, '$.ParentCategoryId') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.ParentCategoryId') AS DOUBLE) = 0), false)) THEN NULL ELSE CASE WHEN (json_type(j, '$.ParentCategoryId') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.ParentCategoryId') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.ParentCategoryId') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.ParentCategoryId') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.ParentCategoryId') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.ParentCategoryId'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.ParentCategoryId') AS BIGINT) END END END AS ParentCategoryId
    FROM b
)
SELECT request_id, variant, CASE WHEN reason IS NULL THEN 'ok' ELSE 'invalid' END AS status, reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT coalesce(max(CategoryId), 0) FROM category)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS BIGINT) AS CategoryId,
       CASE WHEN reason IS NULL THEN Name END AS Name, CASE WHEN reason IS NULL THEN Description END AS Description,
       CASE WHEN reason IS NULL THEN Image END AS Image, CASE WHEN reason IS NULL THEN ParentCategoryId END AS ParentCategoryId
FROM v
