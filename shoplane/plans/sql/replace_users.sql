-- Users after full replacements: the last object-bodied request per user overwrites the columns.
WITH r AS (
    SELECT DISTINCT request_id, path_id, CASE WHEN json_valid(body) THEN body END AS body FROM api_request WHERE route = 'PUT /updateUser_login/:UserId'
), k AS (
    SELECT request_id, body,
           CASE WHEN regexp_full_match(trim(path_id, ' '), '[0-9]+') THEN TRY_CAST(trim(path_id, ' ') AS BIGINT) END AS uid
    FROM r WHERE regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_valid(body) AND json_type(body) = 'OBJECT'
), last AS (
    SELECT uid, arg_max(body, request_id) AS b FROM k WHERE uid IS NOT NULL GROUP BY uid
), v AS (
    SELECT uid,
           CASE WHEN json_type(b, '$.Name') = 'VARCHAR' THEN json_extract_string(b, '$.Name') END AS Name,
           CASE WHEN json_type(b, '$.Surname') = 'VARCHAR' THEN json_extract_string(b, '$.Surname') END AS Surname,
           CASE WHEN json_type(b, '$.IdNumber') = 'VARCHAR' THEN json_extract_string(b, '$.IdNumber') END AS IdNumber,
           CASE WHEN json_type(b, '$.Gender') = 'VARCHAR' THEN json_extract_string(b, '$.Gender') END AS Gender,
           CASE WHEN json_type(b, '$.Email') = 'VARCHAR' THEN json_extract_string(b, '$.Email') END AS Email,
           CASE WHEN json_type(b, '$.PhoneNumber') = 'VARCHAR' THEN json_extract_string(b, '$.PhoneNumber') END AS PhoneNumber,
           CASE WHEN json_type(b, '$.FaceImage') = 'VARCHAR' THEN json_extract_string(b, '$.FaceImage') END AS FaceImage,
           CASE WHEN json_type(b, '$.Role') = 'VARCHAR' THEN json_extract_string(b, '$.Role') END AS Role,
           CASE WHEN json_type(b, '$.ConfirmedUser') = 'BOOLEAN' THEN CAST(json_extract_string(b, '$.ConfirmedUser') AS BOOLEAN) END AS ConfirmedUser,
           CASE WHEN json_type(b, '$.HomeAddressID') IN ('BIGINT', 'UBIGINT')
                     OR (json_type(b, '$.HomeAddressID') = 'DOUBLE'
                         AND TRY_CAST(json_extract_string(b, '$.HomeAddressID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(b, '$.HomeAddressID') AS DOUBLE)))
                THEN TRY_CAST(TRY_CAST(json_extract_string(b, '$.HomeAddressID') AS DOUBLE) AS BIGINT) END AS HomeAddressID
    FROM last
)
SELECT u.UserId,
       CASE WHEN v.uid IS NOT NULL THEN v.Name ELSE u.Name END AS Name,
       CASE WHEN v.uid IS NOT NULL THEN v.Surname ELSE u.Surname END AS Surname,
       CASE WHEN v.uid IS NOT NULL THEN v.IdNumber ELSE u.IdNumber END AS IdNumber,
       CASE WHEN v.uid IS NOT NULL THEN v.Gender ELSE u.Gender END AS Gender,
       CASE WHEN v.uid IS NOT NULL THEN v.Email ELSE u.Email END AS Email,
       CASE WHEN v.uid IS NOT NULL THEN v.PhoneNumber ELSE u.PhoneNumber END AS PhoneNumber,
       CASE WHEN v.uid IS NOT NULL THEN v.FaceImage ELSE u.FaceImage END AS FaceImage,
       CASE WHEN v.uid IS NOT NULL THEN v.Role ELSE u.Role END AS Role,
       CASE WHEN v.uid IS NOT NULL THEN v.ConfirmedUser ELSE u.ConfirmedUser END AS ConfirmedUser,
       u.DateOfBirth,
       CASE WHEN v.uid IS NOT NULL THEN v.HomeAddressID ELSE u.HomeAddressID END AS HomeAddressID
FROM user_tb u LEFT JOIN v ON v.uid = u.UserId
