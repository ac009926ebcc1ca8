-- Every distinct request sorted into ok or invalid with the first failing reason.
WITH r AS (
    SELECT DISTINCT request_id, request_ts, route, path_id, body FROM api_request
), c AS (
    SELECT *, (starts_with(route, 'POST') OR starts_with(route, 'PUT')) AND route <> 'PUT /api/images/:imageId/set-cover' AS needs_body,
              contains(route, ':') AND route <> 'GET /new_getUser_with_email/:Email' AS numeric_path
    FROM r
), x AS (
    SELECT *, CASE
        WHEN numeric_path AND NOT coalesce(regexp_full_match(trim(path_id, ' '), '[0-9]+') AND TRY_CAST(trim(path_id, ' ') AS BIGINT) > 0, false) THEN 'bad_path_id'
        WHEN needs_body AND (body IS NULL OR regexp_full_match(body, '\s*')) THEN 'missing_body'
        WHEN needs_body AND NOT coalesce(CASE WHEN json_valid(body) THEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_type(body) = 'OBJECT' END, false) THEN 'malformed_body'
    END AS reason FROM c
)
SELECT request_id, request_ts, route, CASE WHEN reason IS NULL THEN 'ok' ELSE 'invalid' END AS status, reason FROM x
