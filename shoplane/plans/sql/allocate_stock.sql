-- Stock handed out to pending order lines in the order of their orders.
WITH l AS (
    SELECT i.ItemId, i.OrderID, i.ProductID, i.Quantity, greatest(coalesce(p.StockQuantity, 0), 0) AS stock,
           coalesce(sum(i.Quantity) OVER (PARTITION BY i.ProductID ORDER BY o.OrderDate NULLS LAST, i.OrderID, i.ItemId
                                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before
    FROM order_items i JOIN shop_order o ON o.OrderId = i.OrderID LEFT JOIN product p ON p.ProductId = i.ProductID
    WHERE i.Quantity > 0 AND lower(trim(i.ItemStatus, ' ')) = 'pending' AND lower(trim(o.OrderStatus, ' ')) = 'pending'
), a AS (
    SELECT *, CAST(greatest(least(Quantity, stock - before), 0) AS INTEGER) AS allocated FROM l
)
SELECT ItemId, OrderID, ProductID, Quantity, allocated, Quantity - allocated AS missing,
       bool_and(allocated = Quantity) OVER (PARTITION BY OrderID) AS order_ready
FROM a
