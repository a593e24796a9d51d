SELECT productID, productName, discontinued FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_details d WHERE d.productID = p.productID)
