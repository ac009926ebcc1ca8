-- Sign-ups decided one by one in request order against stored accounts and earlier accepted sign-ups.
WITH RECURSIVE reqs AS (
    SELECT DISTINCT request_id, request_ts, route, CASE WHEN json_valid(body) THEN body END AS body
    FROM api_request WHERE route IN ('POST /new_user_register')
), b AS (
    SELECT request_id, request_ts, route,
           CASE WHEN regexp_full_match(body, '\s*\{[\s\S]*\}\s*') AND json_type(body) = 'OBJECT' THEN body::JSON END AS j
    FROM reqs
), v AS (
    SELECT request_id, request_ts,
           j IS NULL OR NOT coalesce((json_type(j, '$.Name') IS NOT NULL AND json_type(j, '$.Name') <> 'NULL' AND json_extract_string(j, '$.Name') <> '') AND (json_type(j, '$.Email') IS NOT NULL AND json_type(j, '$.Email') <> 'NULL' AND json_extract_string(j, '$.Email') <> '') AND (json_type(j, '$.PasswordHash') IS NOT NULL AND json_type(j, '$.PasswordHash') <> 'NULL' AND json_extract_string(j, '$.PasswordHash') <> ''), false) AS invalid,
           lower(CASE WHEN json_type(j, '$.Email') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.Email') END) AS email, CASE WHEN json_type(j, '$.IdNumber') NOT IN ('OBJECT', 'ARRAY') THEN json_extract_string(j, '$.IdNumber') END AS id_number, CASE WHEN json_type(j, '$.FaceImageName') = 'VARCHAR' THEN '/ID_uploads/' || (epoch_us(request_ts) // 1000) || CASE WHEN contains(json_extract_string(j, '$.FaceImageName'), '.') THEN regexp_extract(json_extract_string(j, '$.FaceImageName'), '(\.[^.]*)$', 1) ELSE '' END END AS FaceImage
    FROM b
), cand AS (
    SELECT request_id, email, id_number, row_number() OVER (ORDER BY request_id) AS rn FROM v WHERE NOT invalid
), walk(rn, request_id, emails, ids, decision) AS (
    SELECT 0, CAST(NULL AS BIGINT),
           (SELECT coalesce(list(lower(Email)), []) FROM user_tb WHERE Email IS NOT NULL),
           (SELECT coalesce(list(IdNumber), []) FROM user_tb WHERE IdNumber IS NOT NULL),
           CAST(NULL AS VARCHAR)
    UNION ALL
    SELECT c.rn, c.request_id,
           CASE WHEN NOT list_contains(w.emails, c.email)
                     AND (c.id_number IS NULL OR NOT list_contains(w.ids, c.id_number)) THEN list_append(w.emails, c.email)
                ELSE w.emails END,
           CASE WHEN NOT list_contains(w.emails, c.email) AND c.id_number IS NOT NULL
                     AND NOT list_contains(w.ids, c.id_number) THEN list_append(w.ids, c.id_number)
                ELSE w.ids END,
           CASE WHEN list_contains(w.emails, c.email) THEN 'email_taken'
                WHEN c.id_number IS NOT NULL AND list_contains(w.ids, c.id_number) THEN 'id_number_taken'
                ELSE 'ok' END
    FROM walk w JOIN cand c ON c.rn = w.rn + 1
), decided AS (
    SELECT request_id, decision FROM walk WHERE rn > 0
)
SELECT v.request_id,
       CASE WHEN v.invalid THEN 'invalid' WHEN d.decision = 'ok' THEN 'ok' ELSE 'conflict' END AS status,
       CASE WHEN v.invalid THEN 'missing_field' WHEN d.decision <> 'ok' THEN d.decision END AS reason,
       CAST(CASE WHEN d.decision = 'ok' THEN (SELECT coalesce(max(UserId), 0) FROM user_tb)
            + row_number() OVER (PARTITION BY d.decision = 'ok' ORDER BY v.request_id) END AS BIGINT) AS UserId,
       v.email AS Email, v.FaceImage
FROM v LEFT JOIN decided d ON d.request_id = v.request_id
