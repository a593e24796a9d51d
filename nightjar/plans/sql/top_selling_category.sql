SELECT t.month, t.categoryID, c.categoryName, t.total_gross_revenue
FROM (
  SELECT *, rank() OVER (PARTITION BY month ORDER BY total_gross_revenue DESC NULLS LAST) AS rk
  FROM (
    SELECT ml.month, p.categoryID, CAST(sum(ml.revenue) AS DECIMAL(38,6)) AS total_gross_revenue
    FROM month_lines ml JOIN products p ON ml.productID = p.productID
    GROUP BY ml.month, p.categoryID)) t
JOIN categories c ON t.categoryID = c.categoryID
WHERE t.rk = 1
ORDER BY month NULLS FIRST, total_gross_revenue DESC NULLS LAST, categoryID
