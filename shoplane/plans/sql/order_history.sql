-- Order history documents with catalog name fallbacks, cover images and the
-- order's position in its user's history.
WITH covers AS (
    SELECT p.ProductId AS pid, p.ProductName AS cname, p.ProductDescription AS cdesc,
           i.ImageId AS cover_id, i.Image_url AS url
    FROM product p LEFT JOIN product_image i ON i.ProductID = p.ProductId AND i.SortOrder = 0
), lines AS (
    SELECT it.OrderID AS oid, it.ItemId AS item_id, c.cover_id,
           {'ItemId': it.ItemId, 'ProductID': it.ProductID,
            'ProductName': CASE WHEN it.ProductName IS NULL OR it.ProductName = '' THEN c.cname ELSE it.ProductName END,
            'ProductDescription': CASE WHEN it.ProductDescription IS NULL OR it.ProductDescription = '' THEN c.cdesc ELSE it.ProductDescription END,
            'PricePerItem': it.PricePerItem, 'Quantity': it.Quantity, 'ImageUrl': c.url} AS e
    FROM order_items it LEFT JOIN covers c ON c.pid = it.ProductID
), docs AS (
    SELECT oid, list(e ORDER BY item_id, cover_id NULLS FIRST) AS items FROM lines GROUP BY oid
)
SELECT o.OrderId, o.UserID, o.OrderNumber, o.OrderDate, o.TotalAmount, o.OrderStatus, o.PaymentStatus,
       o.ShippingAddrID, o.BillingAddrID, d.items,
       CAST(row_number() OVER (PARTITION BY o.UserID ORDER BY o.OrderDate DESC NULLS LAST, o.OrderId DESC) AS INTEGER) AS position
FROM shop_order o JOIN docs d ON d.oid = o.OrderId
