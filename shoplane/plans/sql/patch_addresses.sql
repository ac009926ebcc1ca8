-- Addresses after partial updates; an explicit null clears a field.
WITH reqs AS (
    SELECT DISTINCT request_id, request_ts, route, path_id, CASE WHEN json_valid(body) THEN body END AS body
    FROM api_request WHERE route IN ('PUT /api/addresses/:id')
), b AS (
    SELECT request_id, request_ts, route,
           CASE WHEN regexp_full_match(trim(path_id, ' '), '[0-9]+') THEN TRY_CAST(trim(path_id, ' ') AS BIGINT) END AS k,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
    FROM reqs
), v AS (
    SELECT request_id, request_ts, route, k, j, CASE WHEN NOT (json_type(j, '$.UserID') IS NULL OR json_type(j, '$.UserID') = 'NULL') THEN CASE WHEN (json_type(j, '$.UserID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.UserID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.UserID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.UserID') AS BIGINT) END END AS val_UserID, json_type(j, '$.UserID') IS NOT NULL AS has_UserID, CASE WHEN NOT (json_type(j, '$.AddressType') IS NULL OR json_type(j, '$.AddressType') = 'NULL') THEN CASE WHEN json_type(j, '$.AddressType') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.AddressType') END END AS val_AddressType, json_type(j, '$.AddressType') IS NOT NULL AS has_AddressType, CASE WHEN NOT (json_type(j, '$.Label') IS NULL OR json_type(j, '$.Label') = 'NULL') THEN CASE WHEN json_type(j, '$.Label') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Label') END END AS val_Label, json_type(j, '$.Label') IS NOT NULL AS has_Label, CASE WHEN NOT (json_type(j, '$.MeantFor') IS NULL OR json_type(j, '$.MeantFor') = 'NULL') THEN CASE WHEN json_type(j, '$.MeantFor') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.MeantFor') END END AS val_MeantFor, json_type(j, '$.MeantFor') IS NOT NULL AS has_MeantFor, CASE WHEN NOT (json_type(j, '$.Address1') IS NULL OR json_type(j, '$.Address1') = 'NULL') THEN CASE WHEN json_type(j, '$.Address1') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Address1') END END AS val_Address1, json_type(j, '$.Address1') IS NOT NULL AS has_Address1, CASE WHEN NOT (json_type(j, '$.Address2') IS NULL OR json_type(j, '$.Address2') = 'NULL') THEN CASE WHEN json_type(j, '$.Address2') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Address2') END END AS val_Address2, json_type(j, '$.Address2') IS NOT NULL AS has_Address2, CASE WHEN NOT (json_type(j, '$.Country') IS NULL OR json_type(j, '$.Country') = 'NULL') THEN CASE WHEN json_type(j, '$.Country') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Country') END END AS val_Country, json_type(j, '$.Country') IS NOT NULL AS has_Country, CASE WHEN NOT (json_type(j, '$.Province') IS NULL OR json_type(j, '$.Province') = 'NULL') THEN CASE WHEN json_type(j, '$.Province') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Province') END END AS val_Province, json_type(j, '$.Province') IS NOT NULL AS has_Province, CASE WHEN NOT (json_type(j, '$.ZipCode') IS NULL OR json_type(j, '$.ZipCode') = 'NULL') THEN CASE WHEN json_type(j, '$.ZipCode') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ZipCode') END END AS val_ZipCode, json_type(j, '$.ZipCode') IS NOT NULL AS has_ZipCode FROM b
), applying AS (
    SELECT * FROM v WHERE j IS NOT NULL AND (json_type(j, '$.UserID') IS NOT NULL OR json_type(j, '$.AddressType') IS NOT NULL OR json_type(j, '$.Label') IS NOT NULL OR json_type(j, '$.MeantFor') IS NOT NULL OR json_type(j, '$.Address1') IS NOT NULL OR json_type(j, '$.Address2') IS NOT NULL OR json_type(j, '$.Country') IS NOT NULL OR json_type(j, '$.Province') IS NOT NULL OR json_type(j, '$.ZipCode') IS NOT NULL) AND NOT ((json_type(j, '$.UserID') IS NOT NULL AND NOT coalesce(((json_type(j, '$.UserID') IS NULL OR json_type(j, '$.UserID') = 'NULL') OR (CASE WHEN (json_type(j, '$.UserID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.UserID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.UserID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.UserID') AS BIGINT) END) IS NOT NULL), false)) OR (json_type(j, '$.AddressType') IS NOT NULL AND NOT coalesce(((json_type(j, '$.AddressType') IS NULL OR json_type(j, '$.AddressType') = 'NULL') OR (CASE WHEN json_type(j, '$.AddressType') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.AddressType') END) IS NOT NULL), false)) OR (json_type(j, '$.Label') IS NOT NULL AND NOT coalesce(((json_type(j, '$.Label') IS NULL OR json_type(j, '$.Label') = 'NULL') OR (CASE WHEN json_type(j, '$.Label') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Label') END) IS NOT NULL), false)) OR (json_type(j, '$.MeantFor') IS NOT NULL AND NOT coalesce(((json_type(j, '$.MeantFor') IS NULL OR json_type(j, '$.MeantFor') = 'NULL') OR (CASE WHEN json_type(j, '$.MeantFor') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.MeantFor') END) IS NOT NULL), false)) OR (json_type(j, '$.Address1') IS NOT NULL AND NOT coalesce(((json_type(j, '$.Address1') IS NULL OR json_type(j, '$.Address1') = 'NULL') OR (CASE WHEN json_type(j, '$.Address1') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Address1') END) IS NOT NULL), false)) OR (json_type(j, '$.Address2') IS NOT NULL AND NOT coalesce(((json_type(j, '$.Address2') IS NULL OR json_type(j, '$.Address2') = 'NULL') OR (CASE WHEN json_type(j, '$.Address2') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Address2') END) IS NOT NULL), false)) OR (json_type(j, '$.Country') IS NOT NULL AND NOT coalesce(((json_type(j, '$.Country') IS NULL OR json_type(j, '$.Country') = 'NULL') OR (CASE WHEN json_type(j, '$.Country') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Country') END) IS NOT NULL), false)) OR (json_type(j, '$.Province') IS NOT NULL AND NOT coalesce(((json_type(j, '$.Province') IS NULL OR json_type(j, '$.Province') = 'NULL') OR (CASE WHEN json_type(j, '$.Province') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Province') END) IS NOT NULL), false)) OR (json_type(j, '$.ZipCode') IS NOT NULL AND NOT coalesce(((json_type(j, '$.ZipCode') IS NULL OR json_type(j, '$.ZipCode') = 'NULL') OR (CASE WHEN json_type(j, '$.ZipCode') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ZipCode') END) IS NOT NULL), false))) AND k IN (SELECT AddressId FROM address WHERE AddressId IS NOT NULL)
), a AS (
    SELECT k, bool_or(has_UserID) AS has_UserID, arg_max_null(val_UserID, request_id) FILTER (WHERE has_UserID) AS val_UserID, bool_or(has_AddressType) AS has_AddressType, arg_max_null(val_AddressType, request_id) FILTER (WHERE has_AddressType) AS val_AddressType, bool_or(has_Label) AS has_Label, arg_max_null(val_Label, request_id) FILTER (WHERE has_Label) AS val_Label, bool_or(has_MeantFor) AS has_MeantFor, arg_max_null(val_MeantFor, request_id) FILTER (WHERE has_MeantFor) AS val_MeantFor, bool_or(has_Address1) AS has_Address1, arg_max_null(val_Address1, request_id) FILTER (WHERE has_Address1) AS val_Address1, bool_or(has_Address2) AS has_Address2, arg_max_null(val_Address2, request_id) FILTER (WHERE has_Address2) AS val_Address2, bool_or(has_Country) AS has_Country, arg_max_null(val_Country, request_id) FILTER (WHERE has_Country) AS val_Country, bool_or(has_Province) AS has_Province, arg_max_null(val_Province, request_id) FILTER (WHERE has_Province) AS val_Province, bool_or(has_ZipCode) AS has_ZipCode, arg_max_null(val_ZipCode, request_id) FILTER (WHERE has_ZipCode) AS val_ZipCode FROM applying GROUP BY k
)
SELECT t.AddressId, CASE WHEN coalesce(a.has_UserID, false) THEN a.val_UserID ELSE t.UserID END AS UserID, CASE WHEN coalesce(a.has_AddressType, false) THEN a.val_AddressType ELSE t.AddressType END AS AddressType, CASE WHEN coalesce(a.has_Label, false) THEN a.val_Label ELSE t.Label END AS Label, CASE WHEN coalesce(a.has_MeantFor, false) THEN a.val_MeantFor ELSE t.MeantFor END AS MeantFor, CASE WHEN coalesce(a.has_Address1, false) THEN a.val_Address1 ELSE t.Address1 END AS Address1, CASE WHEN coalesce(a.has_Address2, false) THEN a.val_Address2 ELSE t.Address2 END AS Address2, t.CityOrSuburb, CASE WHEN coalesce(a.has_Province, false) THEN a.val_Province ELSE t.Province END AS Province, CASE WHEN coalesce(a.has_ZipCode, false) THEN a.val_ZipCode ELSE t.ZipCode END AS ZipCode, CASE WHEN coalesce(a.has_Country, false) THEN a.val_Country ELSE t.Country END AS Country, t.CreatedAt
FROM address t LEFT JOIN a ON a.k = t.AddressId
