WITH keyed AS (
  SELECT 'sales_regions' AS table_name, NULL::DATE AS extract_date, CAST(regionID AS VARCHAR) AS key_value, regionID IS NULL AS is_null FROM sales_regions
  UNION ALL SELECT 'territories', NULL, territoryID, territoryID IS NULL FROM territories
  UNION ALL SELECT 'shippers', NULL, CAST(shipperID AS VARCHAR), shipperID IS NULL FROM shippers
  UNION ALL SELECT 'categories', NULL, CAST(categoryID AS VARCHAR), categoryID IS NULL FROM categories
  UNION ALL SELECT 'employees', NULL, CAST(employeeID AS VARCHAR), employeeID IS NULL FROM employees
  UNION ALL SELECT 'suppliers', NULL, CAST(supplierID AS VARCHAR), supplierID IS NULL FROM suppliers
  UNION ALL SELECT 'products', NULL, CAST(productID AS VARCHAR), productID IS NULL FROM products
  UNION ALL SELECT 'customers', NULL, customerID, customerID IS NULL FROM customers
  UNION ALL SELECT 'order_headers', CAST(extracted_at AT TIME ZONE 'UTC' AS DATE), CAST(orderID AS VARCHAR), orderID IS NULL FROM order_headers
)
SELECT table_name, extract_date, key_value, count(*) AS row_count
FROM keyed GROUP BY table_name, extract_date, key_value
HAVING count(*) >= 2 OR bool_or(is_null)
