SELECT s.country, CAST(year(ml.orderDate) AS INTEGER) AS order_year, count(DISTINCT s.supplierID) AS suppliers,
       CAST(sum(ml.revenue) AS DECIMAL(38,6)) AS gross_revenue
FROM month_lines ml JOIN products p ON ml.productID = p.productID JOIN suppliers s ON p.supplierID = s.supplierID
GROUP BY s.country, year(ml.orderDate)
