WITH d AS (SELECT DISTINCT * FROM order_headers),
s AS (
  SELECT *, lag(struct_pack(customerID, employeeID, orderDate, requiredDate, shippedDate, shipVia, freight, shipName,
                            shipAddress, shipCity, shipRegion, shipPostalCode, shipCountry))
              OVER (PARTITION BY orderID ORDER BY extracted_at) AS prev,
            struct_pack(customerID, employeeID, orderDate, requiredDate, shippedDate, shipVia, freight, shipName,
                        shipAddress, shipCity, shipRegion, shipPostalCode, shipCountry) AS cur,
            row_number() OVER (PARTITION BY orderID ORDER BY extracted_at) AS rn
  FROM d),
v AS (SELECT * FROM s WHERE rn = 1 OR prev IS DISTINCT FROM cur)
SELECT orderID, customerID, employeeID, orderDate, requiredDate, shippedDate, shipVia, freight, shipName, shipAddress,
       shipCity, shipRegion, shipPostalCode, shipCountry, extracted_at AS valid_from,
       lead(extracted_at) OVER (PARTITION BY orderID ORDER BY extracted_at) AS valid_to,
       lead(extracted_at) OVER (PARTITION BY orderID ORDER BY extracted_at) IS NULL AS is_current
FROM v
