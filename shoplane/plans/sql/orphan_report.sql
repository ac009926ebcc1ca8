-- Stored references pointing at a missing parent row.
SELECT 'order_items.OrderID' AS relation, ItemId AS child_id, OrderID AS missing_id FROM order_items
    WHERE OrderID IS NOT NULL AND OrderID <> 0 AND OrderID NOT IN (SELECT OrderId FROM shop_order)
UNION ALL SELECT 'order_items.ProductID', ItemId, ProductID FROM order_items
    WHERE ProductID IS NOT NULL AND ProductID <> 0 AND ProductID NOT IN (SELECT ProductId FROM product)
UNION ALL SELECT 'product_image.ProductID', ImageId, ProductID FROM product_image
    WHERE ProductID IS NOT NULL AND ProductID <> 0 AND ProductID NOT IN (SELECT ProductId FROM product)
UNION ALL SELECT 'product.CategoryID', ProductId, CategoryID FROM product
    WHERE CategoryID IS NOT NULL AND CategoryID <> 0 AND CategoryID NOT IN (SELECT CategoryId FROM category)
UNION ALL SELECT 'product_type.CategoryID', TypeId, CategoryID FROM product_type
    WHERE CategoryID IS NOT NULL AND CategoryID <> 0 AND CategoryID NOT IN (SELECT CategoryId FROM category)
UNION ALL SELECT 'category.ParentCategoryId', CategoryId, ParentCategoryId FROM category
    WHERE ParentCategoryId IS NOT NULL AND ParentCategoryId <> 0 AND ParentCategoryId NOT IN (SELECT CategoryId FROM category)
UNION ALL SELECT 'shop_order.UserID', OrderId, UserID FROM shop_order
    WHERE UserID IS NOT NULL AND UserID <> 0 AND UserID NOT IN (SELECT UserId FROM user_tb)
UNION ALL SELECT 'shop_order.ShippingAddrID', OrderId, ShippingAddrID FROM shop_order
    WHERE ShippingAddrID IS NOT NULL AND ShippingAddrID <> 0 AND ShippingAddrID NOT IN (SELECT AddressId FROM address)
UNION ALL SELECT 'address.UserID', AddressId, UserID FROM address
    WHERE UserID IS NOT NULL AND UserID <> 0 AND UserID NOT IN (SELECT UserId FROM user_tb)
UNION ALL SELECT 'user_tb.HomeAddressID', UserId, HomeAddressID FROM user_tb
    WHERE HomeAddressID IS NOT NULL AND HomeAddressID <> 0 AND HomeAddressID NOT IN (SELECT AddressId FROM address)
