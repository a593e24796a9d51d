SELECT l.orderID, l.productID, l.unitPrice, p.unitPrice AS catalogPrice,
       CAST(l.unitPrice AS DOUBLE) / CAST(p.unitPrice AS DOUBLE) AS price_ratio, l.extracted_at
FROM lines l JOIN products p ON l.productID = p.productID
WHERE l.unitPrice IS NOT NULL AND p.unitPrice > 0 AND abs(l.unitPrice - p.unitPrice) > 0.25 * p.unitPrice
