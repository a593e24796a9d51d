SELECT o.orderID, o.customerID, o.orderDate, count(l.orderID) AS line_count,
       CAST(sum(l.revenue) AS DECIMAL(38,6)) AS gross_revenue, o.freight,
       CAST(sum(l.revenue) + o.freight AS DECIMAL(38,6)) AS order_total
FROM current_orders o LEFT JOIN lines l ON l.orderID = o.orderID
GROUP BY o.orderID, o.customerID, o.orderDate, o.freight
