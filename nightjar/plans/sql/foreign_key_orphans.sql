WITH rel AS (
  SELECT 'territories.regionID -> sales_regions.regionID' AS relationship, CAST(regionID AS VARCHAR) AS v FROM territories
    WHERE regionID IS NOT NULL AND regionID NOT IN (SELECT regionID FROM sales_regions WHERE regionID IS NOT NULL)
  UNION ALL SELECT 'products.supplierID -> suppliers.supplierID', CAST(supplierID AS VARCHAR) FROM products
    WHERE supplierID IS NOT NULL AND supplierID NOT IN (SELECT supplierID FROM suppliers WHERE supplierID IS NOT NULL)
  UNION ALL SELECT 'products.categoryID -> categories.categoryID', CAST(categoryID AS VARCHAR) FROM products
    WHERE categoryID IS NOT NULL AND categoryID NOT IN (SELECT categoryID FROM categories WHERE categoryID IS NOT NULL)
  UNION ALL SELECT 'order_headers.customerID -> customers.customerID', customerID FROM order_headers
    WHERE customerID IS NOT NULL AND customerID NOT IN (SELECT customerID FROM customers WHERE customerID IS NOT NULL)
  UNION ALL SELECT 'order_headers.employeeID -> employees.employeeID', CAST(employeeID AS VARCHAR) FROM order_headers
    WHERE employeeID IS NOT NULL AND employeeID NOT IN (SELECT employeeID FROM employees WHERE employeeID IS NOT NULL)
  UNION ALL SELECT 'order_headers.shipVia -> shippers.shipperID', CAST(shipVia AS VARCHAR) FROM order_headers
    WHERE shipVia IS NOT NULL AND shipVia NOT IN (SELECT shipperID FROM shippers WHERE shipperID IS NOT NULL)
  UNION ALL SELECT 'order_details.orderID -> order_headers.orderID', CAST(orderID AS VARCHAR) FROM order_details
    WHERE orderID IS NOT NULL AND orderID NOT IN (SELECT orderID FROM order_headers WHERE orderID IS NOT NULL)
  UNION ALL SELECT 'order_details.productID -> products.productID', CAST(productID AS VARCHAR) FROM order_details
    WHERE productID IS NOT NULL AND productID NOT IN (SELECT productID FROM products WHERE productID IS NOT NULL)
  UNION ALL SELECT 'employee_territories.employeeID -> employees.employeeID', CAST(employeeID AS VARCHAR) FROM employee_territories
    WHERE employeeID IS NOT NULL AND employeeID NOT IN (SELECT employeeID FROM employees WHERE employeeID IS NOT NULL)
  UNION ALL SELECT 'employee_territories.territoryID -> territories.territoryID', territoryID FROM employee_territories
    WHERE territoryID IS NOT NULL AND territoryID NOT IN (SELECT territoryID FROM territories WHERE territoryID IS NOT NULL)
)
SELECT relationship, v AS child_value, count(*) AS row_count FROM rel GROUP BY relationship, v
