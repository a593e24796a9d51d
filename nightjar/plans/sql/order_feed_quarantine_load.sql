WITH sound AS (
  SELECT orderID, min(CAST(extracted_at AT TIME ZONE 'UTC' AS DATE)) AS stored_on
  FROM order_headers
  WHERE (customerID IS NULL OR customerID IN (SELECT customerID FROM customers WHERE customerID IS NOT NULL))
    AND (employeeID IS NULL OR employeeID IN (SELECT employeeID FROM employees WHERE employeeID IS NOT NULL))
    AND (shipVia IS NULL OR shipVia IN (SELECT shipperID FROM shippers WHERE shipperID IS NOT NULL))
  GROUP BY orderID)
SELECT l.orderID, l.productID, l.unitPrice, l.quantity, l.discount, l.extracted_at,
       greatest(CAST(l.extracted_at AT TIME ZONE 'UTC' AS DATE), s.stored_on) AS stored_on
FROM lines l LEFT JOIN sound s ON s.orderID = l.orderID
WHERE (l.orderID IS NULL OR s.orderID IS NOT NULL)
  AND (l.productID IS NULL OR l.productID IN (SELECT productID FROM products WHERE productID IS NOT NULL))
