-- Orders with their buyer's contact details (inner match on the user).
SELECT o.OrderId, o.UserID, o.OrderNumber, o.OrderDate, o.TotalAmount, o.OrderStatus, o.PaymentStatus,
       u.Name AS UserName, u.Surname AS UserSurname, u.Email AS UserEmail, u.PhoneNumber AS UserPhone
FROM shop_order o JOIN user_tb u ON u.UserId = o.UserID
