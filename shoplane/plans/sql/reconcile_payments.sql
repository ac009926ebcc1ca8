-- Completed payments per order next to the order's stored total.
WITH n AS (
    SELECT DISTINCT notice_id, custom_int1, pf_payment_id, trim(amount_gross, ' ') AS t
    FROM payment_notice WHERE payment_status = 'COMPLETE'
), a AS (
    SELECT *, CASE WHEN regexp_full_match(t, '[0-9]{1,10}(\.[0-9]{1,2})?') THEN CAST(t AS DECIMAL(12,2)) END AS amount,
           coalesce('p' || pf_payment_id, 'n' || notice_id) AS payment
    FROM n
), p AS (
    SELECT custom_int1, payment, first(amount ORDER BY notice_id) FILTER (WHERE amount IS NOT NULL) AS amount
    FROM a GROUP BY custom_int1, payment
), g AS (
    SELECT custom_int1, count(*) AS payments, count(*) - count(amount) AS unreadable,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(22,2)) AS paid
    FROM p GROUP BY custom_int1
)
SELECT g.custom_int1 AS OrderId, payments, unreadable, paid, o.TotalAmount, o.PaymentStatus,
       CASE WHEN o.OrderId IS NULL THEN 'unknown_order' WHEN unreadable > 0 OR o.TotalAmount IS NULL THEN 'unclear'
            WHEN paid < o.TotalAmount THEN 'underpaid' WHEN paid > o.TotalAmount THEN 'overpaid' ELSE 'settled' END AS verdict
FROM g LEFT JOIN shop_order o ON o.OrderId = g.custom_int1
