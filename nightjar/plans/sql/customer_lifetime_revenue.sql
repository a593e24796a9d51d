WITH per_order AS (
  SELECT o.orderID, o.customerID, o.orderDate, sum(l.revenue) AS revenue
  FROM first_orders o LEFT JOIN lines l ON l.orderID = o.orderID
  GROUP BY o.orderID, o.customerID, o.orderDate)
SELECT c.customerID, c.companyName, count(p.orderID) AS order_count, min(p.orderDate) AS first_order_date,
       max(p.orderDate) AS last_order_date, CAST(sum(p.revenue) AS DECIMAL(38,6)) AS gross_revenue
FROM customers c LEFT JOIN per_order p ON p.customerID = c.customerID
GROUP BY c.customerID, c.companyName
