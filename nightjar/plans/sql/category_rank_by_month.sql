SELECT month, categoryID, total_gross_revenue,
       CAST(rank() OVER (PARTITION BY month ORDER BY total_gross_revenue DESC NULLS LAST) AS INTEGER) AS revenue_rank
FROM (
  SELECT ml.month, p.categoryID, CAST(sum(ml.revenue) AS DECIMAL(38,6)) AS total_gross_revenue
  FROM month_lines ml JOIN products p ON ml.productID = p.productID
  GROUP BY ml.month, p.categoryID)
