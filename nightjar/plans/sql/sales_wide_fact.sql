SELECT ml.orderID, ml.orderDate, ml.month, ml.customerID, c.companyName AS customerName, ml.employeeID,
       e.lastName || ', ' || e.firstName AS employeeName, ml.productID, p.productName, p.categoryID, cat.categoryName,
       p.supplierID, s.companyName AS supplierName, ml.unitPrice, ml.quantity, ml.discount, ml.revenue AS gross_revenue
FROM month_lines ml
LEFT JOIN customers c ON ml.customerID = c.customerID
LEFT JOIN employees e ON ml.employeeID = e.employeeID
LEFT JOIN products p ON ml.productID = p.productID
LEFT JOIN categories cat ON p.categoryID = cat.categoryID
LEFT JOIN suppliers s ON p.supplierID = s.supplierID
