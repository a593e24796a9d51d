SELECT productID, productName, supplierID, unitsInStock, unitsOnOrder, reorderLevel,
       CAST(reorderLevel - (unitsInStock + unitsOnOrder) AS INTEGER) AS shortfall
FROM products
WHERE discontinued = 0 AND unitsInStock IS NOT NULL AND unitsOnOrder IS NOT NULL AND reorderLevel IS NOT NULL
  AND unitsInStock + unitsOnOrder <= reorderLevel
