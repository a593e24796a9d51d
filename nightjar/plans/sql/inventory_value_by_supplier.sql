SELECT p.supplierID, s.companyName AS supplierName, count(*) AS products,
       count(*) FILTER (WHERE p.discontinued = 1) AS discontinued,
       CAST(sum(p.unitPrice * p.unitsInStock) AS DECIMAL(38,6)) AS stock_value
FROM products p LEFT JOIN suppliers s ON p.supplierID = s.supplierID
GROUP BY p.supplierID, s.companyName
