-- 'Is this identity number registered' probes.
WITH reqs AS (
    SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN body END AS body FROM api_request WHERE route = 'POST /check_idnumber'
), p AS (
    SELECT request_id,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_valid(body) AND json_type(body) = 'OBJECT'
                     AND json_type(body, '$.IdNumber') = 'VARCHAR' THEN body::JSON->>'$.IdNumber' END AS IdNumber
    FROM reqs
)
SELECT request_id, IdNumber, IdNumber IS NOT NULL AND IdNumber IN (SELECT IdNumber FROM user_tb WHERE IdNumber IS NOT NULL) AS "exists"
FROM p
