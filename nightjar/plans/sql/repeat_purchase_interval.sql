WITH d AS (
  SELECT DISTINCT customerID, orderDate FROM first_orders WHERE customerID IS NOT NULL AND orderDate IS NOT NULL),
g AS (
  SELECT customerID, orderDate - lag(orderDate) OVER (PARTITION BY customerID ORDER BY orderDate) AS gap FROM d)
SELECT customerID, count(*) AS order_dates, median(CAST(gap AS DOUBLE)) AS median_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM g GROUP BY customerID HAVING count(*) >= 2
