-- Faults of each stored order and its lines.
WITH l AS (
    SELECT OrderID, count(*) AS n, count(*) FILTER (WHERE Quantity IS NULL OR Quantity < 1) AS bad,
           count(*) FILTER (WHERE SubTotal IS NULL OR SubTotal <> PricePerItem * Quantity) AS wrong, sum(SubTotal) AS s
    FROM order_items GROUP BY OrderID
), a AS (
    SELECT o.OrderId, coalesce(n, 0) AS line_count, coalesce(bad, 0) AS bad_quantities, coalesce(wrong, 0) AS wrong_subtotals,
           CAST(coalesce(s, 0) AS DECIMAL(22,2)) AS subtotal, n IS NULL AS no_lines,
           o.TotalAmount IS NULL OR o.TotalAmount < coalesce(s, 0) AS total_too_low,
           o.OrderNumber IS NOT NULL AND count(*) OVER (PARTITION BY o.OrderNumber) > 1 AS number_shared,
           (o.confirmation_email_sent IS NOT DISTINCT FROM true) <> (o.email_sent_at IS NOT NULL) AS mail_mismatch
    FROM shop_order o LEFT JOIN l ON l.OrderID = o.OrderId
)
SELECT *, bad_quantities + wrong_subtotals = 0 AND NOT no_lines AND NOT total_too_low AND NOT number_shared AND NOT mail_mismatch AS clean
FROM a
