SELECT o.orderID, o.customerID, o.shipCountry, c.country AS customerCountry
FROM current_orders o JOIN customers c ON o.customerID = c.customerID
WHERE o.shipCountry IS NOT NULL AND c.country IS NOT NULL
  AND lower(trim(o.shipCountry, ' ')) <> lower(trim(c.country, ' '))
