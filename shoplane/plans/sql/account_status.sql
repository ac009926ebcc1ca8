-- Login attempts resolved to an account and its state; no password is compared.
WITH reqs AS (
    SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN body END AS body FROM api_request WHERE route IN ('POST /new_loginn', 'POST /loginn')
), probes AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.Email') = 'VARCHAR' AND (body::JSON->>'$.Email') <> ''
                THEN body::JSON->>'$.Email' END AS email
    FROM reqs
), u AS (
    SELECT lower(Email) AS k, arg_min({'id': UserId, 'pw': Password, 'role': Role}, UserId) AS x
    FROM user_tb WHERE Email IS NOT NULL GROUP BY lower(Email)
), a AS (
    SELECT lower(AdminEmail) AS k, arg_min({'id': AdminId, 'role': Role}, AdminId) AS x
    FROM admin_tb WHERE AdminEmail IS NOT NULL GROUP BY lower(AdminEmail)
)
SELECT p.request_id,
       CASE WHEN p.email IS NULL THEN 'invalid'
            WHEN u.k IS NOT NULL AND (u.x.pw IS NULL OR u.x.pw = '' OR u.x.pw = 'null') THEN 'must_set_password'
            WHEN u.k IS NOT NULL THEN 'user'
            WHEN a.k IS NOT NULL THEN 'admin'
            ELSE 'not_found' END AS state,
       CASE WHEN p.email IS NULL THEN NULL WHEN u.k IS NOT NULL THEN u.x.id ELSE a.x.id END AS account_id,
       CASE WHEN p.email IS NULL THEN NULL WHEN u.k IS NOT NULL THEN u.x.role ELSE a.x.role END AS Role
FROM probes p LEFT JOIN u ON u.k = lower(p.email) LEFT JOIN a ON a.k = lower(p.email)
