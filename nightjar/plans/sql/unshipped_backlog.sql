WITH per_order AS (
  SELECT o.orderID, o.employeeID, o.orderDate, sum(l.revenue) AS revenue
  FROM current_orders o LEFT JOIN lines l ON l.orderID = o.orderID
  WHERE o.shippedDate IS NULL
  GROUP BY o.orderID, o.employeeID, o.orderDate)
SELECT employeeID, count(*) AS open_orders, min(orderDate) AS oldest_order_date,
       CAST(sum(revenue) AS DECIMAL(38,6)) AS open_revenue
FROM per_order GROUP BY employeeID
