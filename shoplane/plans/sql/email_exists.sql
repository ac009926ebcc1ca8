-- 'Is this email registered' probes against customer accounts.
WITH reqs AS (
    SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN body END AS body FROM api_request WHERE route = 'POST /check_email'
), p AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.Email') = 'VARCHAR' THEN body::JSON->>'$.Email' END AS Email
    FROM reqs
)
SELECT request_id, Email, Email IS NOT NULL AND lower(Email) IN (SELECT lower(Email) FROM user_tb WHERE Email IS NOT NULL) AS "exists"
FROM p
