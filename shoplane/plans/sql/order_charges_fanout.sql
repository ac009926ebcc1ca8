-- The fee and tax split where each line counts once per image of its product.
WITH k AS (
    SELECT ProductID, count(*) AS k FROM product_image WHERE ProductID IS NOT NULL GROUP BY ProductID
), t AS (
    SELECT it.OrderID, sum(coalesce(k.k, 1)) AS n, sum(coalesce(it.SubTotal, 0) * coalesce(k.k, 1)) AS s
    FROM order_items it LEFT JOIN k ON k.ProductID = it.ProductID GROUP BY it.OrderID
), j AS (
    SELECT o.OrderId, o.TotalAmount, coalesce(t.n, 0) AS line_rows, CAST(coalesce(t.s, 0) AS DECIMAL(22,2)) AS subtotal
    FROM shop_order o LEFT JOIN t ON t.OrderID = o.OrderId
)
SELECT OrderId, TotalAmount, CAST(line_rows AS BIGINT) AS line_rows, subtotal,
       CAST(CASE WHEN TotalAmount IS NOT NULL AND TotalAmount > subtotal THEN 2.00 ELSE 0 END AS DECIMAL(22,2)) AS deliveryFee,
       CAST(CASE WHEN TotalAmount IS NOT NULL AND TotalAmount > subtotal THEN greatest(TotalAmount - subtotal - 2.00, 0) ELSE 0 END AS DECIMAL(22,2)) AS taxAmount
FROM j
