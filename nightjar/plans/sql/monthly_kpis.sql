WITH per_order AS (
  SELECT o.orderID, o.customerID, strftime(date_trunc('month', o.orderDate), '%Y-%m-%d') AS month,
         count(l.orderID) AS n, sum(l.revenue) AS revenue
  FROM first_orders o LEFT JOIN lines l ON l.orderID = o.orderID
  GROUP BY o.orderID, o.customerID, o.orderDate)
SELECT month, count(*) AS orders, sum(n) AS lines, count(DISTINCT customerID) AS customers,
       CAST(sum(revenue) AS DECIMAL(38,6)) AS gross_revenue,
       CAST(sum(revenue) AS DOUBLE) / count(*) AS avg_order_value
FROM per_order GROUP BY month
