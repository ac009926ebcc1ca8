-- Accounts sharing a lower-cased email or an identity number with another account.
WITH u AS (SELECT UserId, lower(Email) AS email_key, IdNumber AS id_key FROM user_tb),
e AS (SELECT email_key, count(*) - 1 AS d, min(UserId) AS f FROM u WHERE email_key IS NOT NULL GROUP BY email_key),
i AS (SELECT id_key, count(*) - 1 AS d, min(UserId) AS f FROM u WHERE id_key IS NOT NULL GROUP BY id_key)
SELECT u.UserId, u.email_key, CAST(coalesce(e.d, 0) AS BIGINT) AS email_dupes, CAST(coalesce(i.d, 0) AS BIGINT) AS id_dupes,
       CASE WHEN coalesce(e.d, 0) > 0 THEN e.f ELSE i.f END AS first_user_id
FROM u LEFT JOIN e ON e.email_key = u.email_key LEFT JOIN i ON i.id_key = u.id_key
WHERE coalesce(e.d, 0) > 0 OR coalesce(i.d, 0) > 0
