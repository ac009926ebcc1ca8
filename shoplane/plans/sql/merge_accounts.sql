-- Accounts joined by any chain of shared emails or identity numbers.
WITH RECURSIVE k AS (
    SELECT UserId, 'e' || lower(Email) AS k FROM user_tb WHERE regexp_matches(Email, '\S')
    UNION ALL SELECT UserId, 'i' || IdNumber FROM user_tb WHERE regexp_matches(IdNumber, '\S')
), l AS (
    SELECT DISTINCT a.UserId AS a, b.UserId AS b FROM k a JOIN k b USING (k)
), r(a, b) AS (
    SELECT UserId, UserId FROM user_tb UNION SELECT r.a, l.b FROM r JOIN l ON l.a = r.b
), s AS (
    SELECT a AS UserId, min(b) AS survivor_id, count(*) AS account_count FROM r GROUP BY a
), o AS (
    SELECT s.survivor_id, count(*) AS n FROM shop_order JOIN s ON s.UserId = shop_order.UserID GROUP BY s.survivor_id
), d AS (
    SELECT s.survivor_id, count(*) AS n FROM address JOIN s ON s.UserId = address.UserID GROUP BY s.survivor_id
)
SELECT s.UserId, s.survivor_id, s.account_count, coalesce(o.n, 0) AS order_count, coalesce(d.n, 0) AS address_count
FROM s LEFT JOIN o USING (survivor_id) LEFT JOIN d USING (survivor_id)
