SELECT orderID, productID, unitPrice, quantity, discount,
       CAST((unitPrice - round(unitPrice * discount, 6)) * quantity AS DECIMAL(38,6)) AS gross_revenue
FROM order_details
