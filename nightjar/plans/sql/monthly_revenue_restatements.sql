WITH known AS (
  SELECT strftime(date_trunc('month', o.orderDate), '%Y-%m-%d') AS month, l.revenue,
         CAST(date_trunc('month', greatest(l.extracted_at, o.extracted_at) AT TIME ZONE 'UTC') AS DATE) AS known_month
  FROM lines l JOIN first_orders o ON l.orderID = o.orderID),
added AS (
  SELECT month, known_month, count(*) AS added_lines, sum(revenue) AS added_revenue FROM known GROUP BY month, known_month)
SELECT month, known_month, added_lines, CAST(added_revenue AS DECIMAL(38,6)) AS added_revenue,
       CAST(sum(added_revenue) OVER (PARTITION BY month ORDER BY known_month) AS DECIMAL(38,6)) AS revenue_to_date
FROM added
