SELECT orderID, customerID, employeeID, shipVia, requiredDate, shippedDate,
       CAST(shippedDate - requiredDate AS INTEGER) AS days_late
FROM current_orders WHERE shippedDate > requiredDate
