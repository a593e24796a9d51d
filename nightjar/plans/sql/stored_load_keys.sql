SELECT DISTINCT orderID, productID, unitPrice, quantity, discount FROM order_details
