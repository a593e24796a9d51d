SELECT orderID, customerID, employeeID, orderDate, requiredDate, shippedDate, shipVia, freight, shipName, shipAddress,
       shipCity, shipRegion, shipPostalCode, shipCountry, extracted_at
FROM current_orders
