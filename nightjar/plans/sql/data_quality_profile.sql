WITH cells AS (
  SELECT 'sales_regions' AS t, unnest(['regionID', 'regionDescription']) AS c,
         unnest([CAST(regionID AS VARCHAR), regionDescription]) AS v FROM sales_regions
  UNION ALL SELECT 'territories', unnest(['territoryID', 'territoryDescription', 'regionID']),
         unnest([territoryID, territoryDescription, CAST(regionID AS VARCHAR)]) FROM territories
  UNION ALL SELECT 'shippers', unnest(['shipperID', 'companyName', 'phone']),
         unnest([CAST(shipperID AS VARCHAR), companyName, phone]) FROM shippers
  UNION ALL SELECT 'categories', unnest(['categoryID', 'categoryName', 'description', 'picture']),
         unnest([CAST(categoryID AS VARCHAR), categoryName, description, picture]) FROM categories
  UNION ALL SELECT 'employees', unnest(['employeeID', 'lastName', 'firstName', 'title', 'titleOfCourtesy', 'birthDate', 'hireDate',
         'address', 'city', 'region', 'postalCode', 'country', 'homePhone', 'extension', 'photo', 'notes', 'reportsTo', 'photoPath']),
         unnest([CAST(employeeID AS VARCHAR), lastName, firstName, title, titleOfCourtesy, CAST(birthDate AS VARCHAR),
         CAST(hireDate AS VARCHAR), address, city, region, postalCode, country, homePhone, extension, photo, notes,
         CAST(reportsTo AS VARCHAR), photoPath]) FROM employees
  UNION ALL SELECT 'employee_territories', unnest(['employeeID', 'territoryID']),
         unnest([CAST(employeeID AS VARCHAR), territoryID]) FROM employee_territories
  UNION ALL SELECT 'suppliers', unnest(['supplierID', 'companyName', 'contactName', 'contactTitle', 'address', 'city', 'region',
         'postalCode', 'country', 'phone', 'fax', 'homePage']),
         unnest([CAST(supplierID AS VARCHAR), companyName, contactName, contactTitle, address, city, region, postalCode,
         country, phone, fax, homePage]) FROM suppliers
  UNION ALL SELECT 'products', unnest(['productID', 'productName', 'supplierID', 'categoryID', 'quantityPerUnit', 'unitPrice',
         'unitsInStock', 'unitsOnOrder', 'reorderLevel', 'discontinued']),
         unnest([CAST(productID AS VARCHAR), productName, CAST(supplierID AS VARCHAR), CAST(categoryID AS VARCHAR), quantityPerUnit,
         CAST(unitPrice AS VARCHAR), CAST(unitsInStock AS VARCHAR), CAST(unitsOnOrder AS VARCHAR), CAST(reorderLevel AS VARCHAR),
         CAST(discontinued AS VARCHAR)]) FROM products
  UNION ALL SELECT 'customers', unnest(['customerID', 'companyName', 'contactName', 'contactTitle', 'address', 'city', 'region',
         'postalCode', 'country', 'phone', 'fax']),
         unnest([customerID, companyName, contactName, contactTitle, address, city, region, postalCode, country, phone, fax]) FROM customers
  UNION ALL SELECT 'order_headers', unnest(['orderID', 'customerID', 'employeeID', 'orderDate', 'requiredDate', 'shippedDate',
         'shipVia', 'freight', 'shipName', 'shipAddress', 'shipCity', 'shipRegion', 'shipPostalCode', 'shipCountry', 'extracted_at']),
         unnest([CAST(orderID AS VARCHAR), customerID, CAST(employeeID AS VARCHAR), CAST(orderDate AS VARCHAR),
         CAST(requiredDate AS VARCHAR), CAST(shippedDate AS VARCHAR), CAST(shipVia AS VARCHAR), CAST(freight AS VARCHAR), shipName,
         shipAddress, shipCity, shipRegion, shipPostalCode, shipCountry, CAST(extracted_at AS VARCHAR)]) FROM order_headers
  UNION ALL SELECT 'order_details', unnest(['orderID', 'productID', 'unitPrice', 'quantity', 'discount', 'extracted_at']),
         unnest([CAST(orderID AS VARCHAR), CAST(productID AS VARCHAR), CAST(unitPrice AS VARCHAR), CAST(quantity AS VARCHAR),
         CAST(discount AS VARCHAR), CAST(extracted_at AS VARCHAR)]) FROM order_details
)
SELECT t AS table_name, c AS column_name, count(*) AS rows, count(*) - count(v) AS nulls, count(DISTINCT v) AS distinct_values
FROM cells GROUP BY t, c
