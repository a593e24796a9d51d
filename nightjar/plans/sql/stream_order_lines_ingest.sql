SELECT orderID, productID, unitPrice, quantity, discount, extracted_at FROM lines
