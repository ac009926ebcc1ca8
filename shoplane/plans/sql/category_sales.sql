-- Sales of each category's whole branch.
WITH RECURSIVE b(CategoryId, member) AS (
    SELECT CategoryId, CategoryId FROM category
    UNION
    SELECT b.CategoryId, c.CategoryId FROM b JOIN category c ON c.ParentCategoryId = b.member
), sold AS (
    SELECT p.CategoryID AS member, i.Quantity, i.SubTotal FROM order_items i JOIN product p ON p.ProductId = i.ProductID
)
SELECT c.CategoryId, c.Name,
       (SELECT count(*) FROM b WHERE b.CategoryId = c.CategoryId) AS branch_size,
       (SELECT count(*) FROM b JOIN product p ON p.CategoryID = b.member WHERE b.CategoryId = c.CategoryId) AS products,
       (SELECT count(*) FROM b JOIN sold s USING (member) WHERE b.CategoryId = c.CategoryId) AS lines,
       (SELECT CAST(coalesce(sum(s.Quantity), 0) AS BIGINT) FROM b JOIN sold s USING (member) WHERE b.CategoryId = c.CategoryId) AS units,
       (SELECT CAST(coalesce(sum(s.SubTotal), 0) AS DECIMAL(22,2)) FROM sold s WHERE s.member = c.CategoryId) AS own_revenue,
       (SELECT CAST(coalesce(sum(s.SubTotal), 0) AS DECIMAL(22,2)) FROM b JOIN sold s USING (member) WHERE b.CategoryId = c.CategoryId) AS revenue
FROM category c
