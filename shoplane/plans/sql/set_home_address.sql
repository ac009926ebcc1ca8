-- Users after home-address changes: the last object-bodied request per user wins.
WITH r AS (
    SELECT DISTINCT request_id, path_id, CASE WHEN json_valid(body) THEN body END AS body FROM api_request WHERE route = 'PUT /updateUser_login_single/:UserId'
), k AS (
    SELECT request_id, body,
           CASE WHEN regexp_full_match(trim(path_id, ' '), '[0-9]+') THEN TRY_CAST(trim(path_id, ' ') AS BIGINT) END AS uid
    FROM r WHERE regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_valid(body) AND json_type(body) = 'OBJECT'
), v AS (
    SELECT uid, request_id,
           CASE WHEN json_type(body, '$.HomeAddressID') IN ('BIGINT', 'UBIGINT')
                     OR (json_type(body, '$.HomeAddressID') = 'DOUBLE'
                         AND TRY_CAST(json_extract_string(body, '$.HomeAddressID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(body, '$.HomeAddressID') AS DOUBLE)))
                THEN TRY_CAST(TRY_CAST(json_extract_string(body, '$.HomeAddressID') AS DOUBLE) AS BIGINT) END AS h
    FROM k WHERE uid IS NOT NULL
), last AS (
    SELECT uid, arg_max_null(h, request_id) AS h FROM v GROUP BY uid
)
SELECT u.UserId, CASE WHEN last.uid IS NOT NULL THEN last.h ELSE u.HomeAddressID END AS HomeAddressID
FROM user_tb u LEFT JOIN last ON last.uid = u.UserId
