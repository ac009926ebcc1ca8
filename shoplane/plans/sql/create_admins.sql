-- Admin account creations; only a password hash is required and it never appears here.
WITH reqs AS (
    SELECT DISTINCT request_id, request_ts, route, CASE WHEN json_valid(body) THEN body END AS body
    FROM api_request WHERE route IN ('POST /admin_tb')
), b AS (
    SELECT request_id, request_ts, route,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
    FROM reqs
), v AS (
    SELECT *, CASE WHEN j IS NULL OR NOT coalesce((json_type(j, '$.AdminPasswordHash') NOT IN ('NULL', 'OBJECT', 'ARRAY') AND json_extract_string(j, '$.AdminPasswordHash') <> ''), false) THEN 'missing_field' END AS reason FROM b
)
SELECT request_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'invalid' END AS status, reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT coalesce(max(AdminId), 0) FROM admin_tb)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS BIGINT) AS AdminId,
       CASE WHEN reason IS NULL THEN CASE WHEN json_type(j, '$.AdminUsername') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.AdminUsername') END END AS AdminUsername, CASE WHEN reason IS NULL THEN CASE WHEN json_type(j, '$.AdminName') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.AdminName') END END AS AdminName, CASE WHEN reason IS NULL THEN CASE WHEN json_type(j, '$.AdminSurname') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.AdminSurname') END END AS AdminSurname, CASE WHEN reason IS NULL THEN CASE WHEN json_type(j, '$.AdminEmail') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.AdminEmail') END END AS AdminEmail, CASE WHEN reason IS NULL THEN CASE WHEN json_type(j, '$.Role') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Role') END END AS Role,
       CASE WHEN reason IS NULL THEN date_trunc('second', request_ts) END AS AccountCreatedDate,
       CASE WHEN reason IS NULL THEN date_trunc('second', request_ts) END AS AdminLastLogin
FROM v
