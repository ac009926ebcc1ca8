-- Customers by the month of their first order, and what they order in each later month.
WITH o AS (
    SELECT nullif(UserID, 0) AS customer, CAST(date_trunc('month', OrderDate) AS DATE) AS month, coalesce(TotalAmount, 0) AS amount
    FROM shop_order WHERE OrderDate IS NOT NULL
), f AS (
    SELECT customer, min(month) AS cohort FROM o WHERE customer IS NOT NULL GROUP BY customer
), s AS (
    SELECT cohort, count(*) AS cohort_size FROM f GROUP BY cohort
)
SELECT f.cohort, o.month, date_diff('month', f.cohort, o.month) AS months_since, coalesce(any_value(s.cohort_size), 0) AS cohort_size,
       count(DISTINCT o.customer) AS customers, count(*) AS orders, CAST(sum(o.amount) AS DECIMAL(22,2)) AS revenue
FROM o LEFT JOIN f ON f.customer = o.customer LEFT JOIN s ON s.cohort = f.cohort
GROUP BY f.cohort, o.month
