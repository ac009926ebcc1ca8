-- Orders after the completed payments that name them.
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
), r AS (
    SELECT o.OrderId, coalesce(g.payments, 0) AS payments, CAST(coalesce(g.paid, 0) AS DECIMAL(22,2)) AS paid,
           coalesce(g.payments > 0 AND g.paid >= o.TotalAmount, false) AS is_paid, o.OrderStatus, o.PaymentStatus
    FROM shop_order o LEFT JOIN g ON g.custom_int1 = o.OrderId
)
SELECT OrderId, payments, paid, is_paid,
       CASE WHEN is_paid AND lower(trim(OrderStatus, ' ')) = 'pending' THEN 'Processing' ELSE OrderStatus END AS OrderStatus,
       CASE WHEN is_paid THEN 'COMPLETE' ELSE PaymentStatus END AS PaymentStatus
FROM r
