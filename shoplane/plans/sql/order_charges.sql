-- Line subtotal per order and the split of the stored total into a 2.00 fee and tax.
WITH t AS (
    SELECT OrderID, count(*) AS n, sum(coalesce(SubTotal, 0)) AS s FROM order_items GROUP BY OrderID
), j AS (
    SELECT o.OrderId, o.TotalAmount, coalesce(t.n, 0) AS line_count, CAST(coalesce(t.s, 0) AS DECIMAL(22,2)) AS subtotal
    FROM shop_order o LEFT JOIN t ON t.OrderID = o.OrderId
)
SELECT OrderId, TotalAmount, CAST(line_count AS BIGINT) AS line_count, subtotal,
       CAST(CASE WHEN TotalAmount IS NOT NULL AND TotalAmount > subtotal THEN 2.00 ELSE 0 END AS DECIMAL(22,2)) AS deliveryFee,
       CAST(CASE WHEN TotalAmount IS NOT NULL AND TotalAmount > subtotal THEN greatest(TotalAmount - subtotal - 2.00, 0) ELSE 0 END AS DECIMAL(22,2)) AS taxAmount
FROM j
