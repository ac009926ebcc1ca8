-- Per customer account: order count, sum of stored totals, first and last order date.
WITH o AS (
    SELECT UserID, count(*) AS n, CAST(sum(coalesce(TotalAmount, 0)) AS DECIMAL(22,2)) AS t, min(OrderDate) AS f, max(OrderDate) AS l
    FROM shop_order WHERE UserID IS NOT NULL GROUP BY UserID
)
SELECT u.UserId, CAST(coalesce(o.n, 0) AS BIGINT) AS order_count, coalesce(o.t, CAST(0 AS DECIMAL(22,2))) AS total_spent,
       o.f AS first_order, o.l AS last_order
FROM user_tb u LEFT JOIN o ON o.UserID = u.UserId
