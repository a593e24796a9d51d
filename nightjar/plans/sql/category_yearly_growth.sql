WITH y AS (
  SELECT p.categoryID, CAST(year(ml.orderDate) AS INTEGER) AS order_year, CAST(sum(ml.revenue) AS DECIMAL(38,6)) AS gross_revenue
  FROM month_lines ml JOIN products p ON ml.productID = p.productID
  WHERE ml.orderDate IS NOT NULL
  GROUP BY p.categoryID, year(ml.orderDate))
SELECT a.categoryID, a.order_year, a.gross_revenue, b.gross_revenue AS prev_revenue,
       CASE WHEN b.gross_revenue IS NULL OR b.gross_revenue = 0 OR a.gross_revenue IS NULL THEN NULL
            ELSE CAST(a.gross_revenue AS DOUBLE) / CAST(b.gross_revenue AS DOUBLE) - 1 END AS growth
FROM y a LEFT JOIN y b ON a.categoryID IS NOT DISTINCT FROM b.categoryID AND b.order_year = a.order_year - 1
