-- The five products most often in the same orders as each product.
WITH l AS (
    SELECT DISTINCT OrderID, ProductID FROM order_items
    WHERE OrderID IS NOT NULL AND ProductID IN (SELECT ProductId FROM product)
), n AS (
    SELECT a.ProductID, b.ProductID AS OtherID, count(*) AS shared_orders
    FROM l a JOIN l b ON a.OrderID = b.OrderID AND a.ProductID <> b.ProductID GROUP BY ALL
), r AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY ProductID ORDER BY shared_orders DESC, OtherID) AS INTEGER) AS position FROM n
)
SELECT r.ProductID, r.position, r.OtherID, p.ProductName AS OtherName, r.shared_orders
FROM r JOIN product p ON p.ProductId = r.OtherID WHERE r.position <= 5
