WITH r AS (
  SELECT p.categoryID, p.productID, p.productName, CAST(sum(ml.revenue) AS DECIMAL(38,6)) AS total_gross_revenue
  FROM month_lines ml JOIN products p ON ml.productID = p.productID
  WHERE p.categoryID IN (SELECT categoryID FROM categories)
  GROUP BY p.categoryID, p.productID, p.productName
  HAVING sum(ml.revenue) IS NOT NULL)
SELECT * FROM (
  SELECT *, CAST(rank() OVER (PARTITION BY categoryID ORDER BY total_gross_revenue DESC) AS INTEGER) AS revenue_rank FROM r)
WHERE revenue_rank <= 5
