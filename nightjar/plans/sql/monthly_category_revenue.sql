SELECT t.month, t.categoryID, c.categoryName, t.total_gross_revenue
FROM (
  SELECT ml.month, p.categoryID, CAST(sum(ml.revenue) AS DECIMAL(38,6)) AS total_gross_revenue
  FROM month_lines ml JOIN products p ON ml.productID = p.productID
  GROUP BY ml.month, p.categoryID) t
LEFT JOIN categories c ON t.categoryID = c.categoryID
