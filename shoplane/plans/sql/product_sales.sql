-- Per product named by order lines: lines, distinct orders, units, revenue and the stored flag.
WITH s AS (
    SELECT ProductID, count(*) AS line_count, count(DISTINCT OrderID) AS order_count,
           CAST(sum(coalesce(Quantity, 0)) AS BIGINT) AS units, CAST(sum(coalesce(SubTotal, 0)) AS DECIMAL(22,2)) AS revenue
    FROM order_items WHERE ProductID IS NOT NULL GROUP BY ProductID
)
SELECT s.ProductID, s.line_count, s.order_count, s.units, s.revenue, p.ProductId IS NOT NULL AS in_catalog, p.IsBestSeller
FROM s LEFT JOIN product p ON p.ProductId = s.ProductID
