WITH added AS (
  SELECT CAST(greatest(l.extracted_at, o.extracted_at) AT TIME ZONE 'UTC' AS DATE) AS extract_date,
         strftime(date_trunc('month', o.orderDate), '%Y-%m-%d') AS month, p.supplierID, sum(l.revenue) AS revenue
  FROM lines l JOIN first_orders o ON l.orderID = o.orderID
  JOIN products p ON l.productID = p.productID JOIN suppliers s ON p.supplierID = s.supplierID
  GROUP BY ALL),
totals AS (
  SELECT *, CAST(sum(revenue) OVER (PARTITION BY month, supplierID ORDER BY extract_date) AS DECIMAL(38,6)) AS new_revenue,
         row_number() OVER (PARTITION BY month, supplierID ORDER BY extract_date) AS turn
  FROM added),
steps AS (
  SELECT *, lag(new_revenue) OVER (PARTITION BY month, supplierID ORDER BY extract_date) AS old_revenue FROM totals)
SELECT extract_date, month, supplierID, old_revenue, new_revenue
FROM steps WHERE turn = 1 OR new_revenue IS DISTINCT FROM old_revenue
