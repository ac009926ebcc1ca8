-- Address creations with the eight required fields checked.
WITH reqs AS (
    SELECT DISTINCT request_id, request_ts, route, CASE WHEN json_valid(body) THEN body END AS body
    FROM api_request WHERE route IN ('POST /api/addresses')
), b AS (
    SELECT request_id, request_ts, route,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
    FROM reqs
), v AS (
    SELECT request_id, request_ts, route, 
           CASE WHEN j IS NULL THEN 'malformed_body' WHEN NOT (NOT coalesce(json_type(j, '$.UserID') IS NULL OR json_type(j, '$.UserID') = 'NULL' OR (json_type(j, '$.UserID') = 'VARCHAR' AND json_extract_string(j, '$.UserID') = '') OR (json_type(j, '$.UserID') = 'BOOLEAN' AND json_extract_string(j, '$.UserID') = 'false') OR (json_type(j, '$.UserID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (NOT coalesce(json_type(j, '$.AddressType') IS NULL OR json_type(j, '$.AddressType') = 'NULL' OR (json_type(j, '$.AddressType') = 'VARCHAR' AND json_extract_string(j, '$.AddressType') = '') OR (json_type(j, '$.AddressType') = 'BOOLEAN' AND json_extract_string(j, '$.AddressType') = 'false') OR (json_type(j, '$.AddressType') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.AddressType') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (NOT coalesce(json_type(j, '$.Label') IS NULL OR json_type(j, '$.Label') = 'NULL' OR (json_type(j, '$.Label') = 'VARCHAR' AND json_extract_string(j, '$.Label') = '') OR (json_type(j, '$.Label') = 'BOOLEAN' AND json_extract_string(j, '$.Label') = 'false') OR (json_type(j, '$.Label') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.Label') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (NOT coalesce(json_type(j, '$.MeantFor') IS NULL OR json_type(j, '$.MeantFor') = 'NULL' OR (json_type(j, '$.MeantFor') = 'VARCHAR' AND json_extract_string(j, '$.MeantFor') = '') OR (json_type(j, '$.MeantFor') = 'BOOLEAN' AND json_extract_string(j, '$.MeantFor') = 'false') OR (json_type(j, '$.MeantFor') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.MeantFor') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (NOT coalesce(json_type(j, '$.Address1') IS NULL OR json_type(j, '$.Address1') = 'NULL' OR (json_type(j, '$.Address1') = 'VARCHAR' AND json_extract_string(j, '$.Address1') = '') OR (json_type(j, '$.Address1') = 'BOOLEAN' AND json_extract_string(j, '$.Address1') = 'false') OR (json_type(j, '$.Address1') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.Address1') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (NOT coalesce(json_type(j, '$.Country') IS NULL OR json_type(j, '$.Country') = 'NULL' OR (json_type(j, '$.Country') = 'VARCHAR' AND json_extract_string(j, '$.Country') = '') OR (json_type(j, '$.Country') = 'BOOLEAN' AND json_extract_string(j, '$.Country') = 'false') OR (json_type(j, '$.Country') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.Country') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (NOT coalesce(json_type(j, '$.Province') IS NULL OR json_type(j, '$.Province') = 'NULL' OR (json_type(j, '$.Province') = 'VARCHAR' AND json_extract_string(j, '$.Province') = '') OR (json_type(j, '$.Province') = 'BOOLEAN' AND json_extract_string(j, '$.Province') = 'false') OR (json_type(j, '$.Province') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.Province') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (NOT coalesce(json_type(j, '$.ZipCode') IS NULL OR json_type(j, '$.ZipCode') = 'NULL' OR (json_type(j, '$.ZipCode') = 'VARCHAR' AND json_extract_string(j, '$.ZipCode') = '') OR (json_type(j, '$.ZipCode') = 'BOOLEAN' AND json_extract_string(j, '$.ZipCode') = 'false') OR (json_type(j, '$.ZipCode') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.ZipCode') AS DOUBLE) = 0), false)) THEN 'missing_field' WHEN NOT (((json_type(j, '$.UserID') IS NULL OR json_type(j, '$.UserID') = 'NULL') OR (CASE WHEN (json_type(j, '$.UserID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.UserID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.UserID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.UserID') AS BIGINT) END) IS NOT NULL) AND ((json_type(j, '$.AddressType') IS NULL OR json_type(j, '$.AddressType') = 'NULL') OR (CASE WHEN json_type(j, '$.AddressType') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.AddressType') END) IS NOT NULL) AND ((json_type(j, '$.Label') IS NULL OR json_type(j, '$.Label') = 'NULL') OR (CASE WHEN json_type(j, '$.Label') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Label') END) IS NOT NULL) AND ((json_type(j, '$.MeantFor') IS NULL OR json_type(j, '$.MeantFor') = 'NULL') OR (CASE WHEN json_type(j, '$.MeantFor') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.MeantFor') END) IS NOT NULL) AND ((json_type(j, '$.Address1') IS NULL OR json_type(j, '$.Address1') = 'NULL') OR (CASE WHEN json_type(j, '$.Address1') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Address1') END) IS NOT NULL) AND ((json_type(j, '$.Address2') IS NULL OR json_type(j, '$.Address2') = 'NULL') OR (CASE WHEN json_type(j, '$.Address2') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Address2') END) IS NOT NULL) AND ((json_type(j, '$.Province') IS NULL OR json_type(j, '$.Province') = 'NULL') OR (CASE WHEN json_type(j, '$.Province') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Province') END) IS NOT NULL) AND ((json_type(j, '$.ZipCode') IS NULL OR json_type(j, '$.ZipCode') = 'NULL') OR (CASE WHEN json_type(j, '$.ZipCode') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ZipCode') END) IS NOT NULL) AND ((json_type(j, '$.Country') IS NULL OR json_type(j, '$.Country') = 'NULL') OR (CASE WHEN json_type(j, '$.Country') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Country') END) IS NOT NULL)) THEN 'bad_value' END AS reason,
           CASE WHEN NOT (json_type(j, '$.UserID') IS NULL OR json_type(j, '$.UserID') = 'NULL') THEN CASE WHEN (json_type(j, '$.UserID') IN ('BIGINT', 'UBIGINT', 'DOUBLE') AND TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE) = floor(TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE))) THEN TRY_CAST(TRY_CAST(json_extract_string(j, '$.UserID') AS DOUBLE) AS BIGINT) WHEN json_type(j, '$.UserID') = 'VARCHAR' AND regexp_full_match(json_extract_string(j, '$.UserID'), '-?[0-9]+') THEN TRY_CAST(json_extract_string(j, '$.UserID') AS BIGINT) END END AS UserID, CASE WHEN NOT (json_type(j, '$.AddressType') IS NULL OR json_type(j, '$.AddressType') = 'NULL') THEN CASE WHEN json_type(j, '$.AddressType') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.AddressType') END END AS AddressType, CASE WHEN NOT (json_type(j, '$.Label') IS NULL OR json_type(j, '$.Label') = 'NULL') THEN CASE WHEN json_type(j, '$.Label') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Label') END END AS Label, CASE WHEN NOT (json_type(j, '$.MeantFor') IS NULL OR json_type(j, '$.MeantFor') = 'NULL') THEN CASE WHEN json_type(j, '$.MeantFor') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.MeantFor') END END AS MeantFor, CASE WHEN NOT (json_type(j, '$.Address1') IS NULL OR json_type(j, '$.Address1') = 'NULL') THEN CASE WHEN json_type(j, '$.Address1') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Address1') END END AS Address1, CASE WHEN NOT (json_type(j, '$.Address2') IS NULL OR json_type(j, '$.Address2') = 'NULL') THEN CASE WHEN json_type(j, '$.Address2') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Address2') END END AS Address2, CASE WHEN NOT (json_type(j, '$.Province') IS NULL OR json_type(j, '$.Province') = 'NULL') THEN CASE WHEN json_type(j, '$.Province') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Province') END END AS Province, CASE WHEN NOT (json_type(j, '$.ZipCode') IS NULL OR json_type(j, '$.ZipCode') = 'NULL') THEN CASE WHEN json_type(j, '$.ZipCode') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.ZipCode') END END AS ZipCode, CASE WHEN NOT (json_type(j, '$.Country') IS NULL OR json_type(j, '$.Country') = 'NULL') THEN CASE WHEN json_type(j, '$.Country') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Country') END END AS Country
    FROM b
)
SELECT request_id, CASE WHEN reason IS NULL THEN 'ok' ELSE 'invalid' END AS status, reason,
       CAST(CASE WHEN reason IS NULL THEN (SELECT coalesce(max(AddressId), 0) FROM address)
            + row_number() OVER (PARTITION BY reason IS NULL ORDER BY request_id) END AS BIGINT) AS AddressId,
       CASE WHEN reason IS NULL THEN UserID END AS UserID, CASE WHEN reason IS NULL THEN AddressType END AS AddressType, CASE WHEN reason IS NULL THEN Label END AS Label, CASE WHEN reason IS NULL THEN MeantFor END AS MeantFor, CASE WHEN reason IS NULL THEN Address1 END AS Address1, CASE WHEN reason IS NULL THEN Address2 END AS Address2, CASE WHEN reason IS NULL THEN CityOrSuburb END AS CityOrSuburb, CASE WHEN reason IS NULL THEN Province END AS Province, CASE WHEN reason IS NULL THEN ZipCode END AS ZipCode, CASE WHEN reason IS NULL THEN Country END AS Country, CASE WHEN reason IS NULL THEN CreatedAt END AS CreatedAt
FROM (SELECT *, CAST(NULL AS VARCHAR) AS CityOrSuburb, request_ts AS CreatedAt FROM v)
