-- Account-by-email lookups: users first, then admins, else not found.
WITH reqs AS (
    SELECT DISTINCT request_id, path_id FROM api_request WHERE route = 'GET /new_getUser_with_email/:Email'
), u AS (
    SELECT r.request_id, 'user' AS source, x.UserId AS account_id, x.Name, x.Surname, x.Email, x.Role
    FROM reqs r JOIN user_tb x ON lower(x.Email) = lower(r.path_id)
), a AS (
    SELECT r.request_id, 'admin' AS source, x.AdminId AS account_id, x.AdminName AS Name, x.AdminSurname AS Surname,
           x.AdminEmail AS Email, x.Role
    FROM reqs r JOIN admin_tb x ON lower(x.AdminEmail) = lower(r.path_id)
    WHERE r.request_id NOT IN (SELECT request_id FROM u)
)
SELECT * FROM u UNION ALL SELECT * FROM a
UNION ALL
SELECT request_id, 'not_found', NULL::BIGINT, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR, NULL::VARCHAR
FROM reqs WHERE request_id NOT IN (SELECT request_id FROM u) AND request_id NOT IN (SELECT request_id FROM a)
