SELECT customerID, companyName, country FROM customers c
WHERE NOT EXISTS (SELECT 1 FROM order_headers o WHERE o.customerID = c.customerID)
