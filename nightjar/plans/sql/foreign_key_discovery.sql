WITH typed AS (SELECT DISTINCT table_name, column_name, data_type FROM duckdb_columns() WHERE data_type IN ('BIGINT', 'VARCHAR')),
cells AS (
  SELECT 'sales_regions' AS t, name AS c, value AS v FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM sales_regions) ON COLUMNS(*))
  UNION ALL SELECT 'territories', name, value FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM territories) ON COLUMNS(*))
  UNION ALL SELECT 'shippers', name, value FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM shippers) ON COLUMNS(*))
  UNION ALL SELECT 'categories', name, value FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM categories) ON COLUMNS(*))
  UNION ALL SELECT 'employees', name, value FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM employees) ON COLUMNS(*))
  UNION ALL SELECT 'employee_territories', name, value FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM employee_territories) ON COLUMNS(*))
  UNION ALL SELECT 'suppliers', name, value FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM suppliers) ON COLUMNS(*))
  UNION ALL SELECT 'products', name, value FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM products) ON COLUMNS(*))
  UNION ALL SELECT 'customers', name, value FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM customers) ON COLUMNS(*))
  UNION ALL SELECT 'order_headers', name, value FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM order_headers) ON COLUMNS(*))
  UNION ALL SELECT 'order_details', name, value FROM (UNPIVOT (SELECT CAST(COLUMNS(*) AS VARCHAR) FROM order_details) ON COLUMNS(*))),
counted AS (SELECT t, c, data_type AS kind, v, count(*) AS n FROM cells JOIN typed ON t = table_name AND c = column_name GROUP BY ALL),
filled AS (SELECT t, c, sum(n) AS child_rows, count(*) AS size FROM counted GROUP BY ALL),
keys AS (SELECT * FROM counted WHERE (t, c) IN (('sales_regions', 'regionID'), ('territories', 'territoryID'), ('shippers', 'shipperID'),
  ('categories', 'categoryID'), ('employees', 'employeeID'), ('suppliers', 'supplierID'), ('products', 'productID'),
  ('customers', 'customerID'), ('order_headers', 'orderID'))),
matched AS (SELECT a.t, a.c, k.t AS pt, k.c AS pc, sum(a.n) AS matched_rows, count(*) AS used_keys
  FROM counted a JOIN keys k ON a.kind = k.kind AND a.v = k.v WHERE (a.t, a.c) <> (k.t, k.c) GROUP BY ALL)
SELECT m.t AS child_table, m.c AS child_column, pt AS parent_table, pc AS parent_column, CAST(f.child_rows AS BIGINT) AS child_rows,
  CAST(matched_rows AS BIGINT) AS matched_rows, p.size AS parent_keys, used_keys,
  (m.t, m.c, pt) IN (('territories', 'regionID', 'sales_regions'), ('products', 'supplierID', 'suppliers'), ('products', 'categoryID', 'categories'),
    ('order_headers', 'customerID', 'customers'), ('order_headers', 'employeeID', 'employees'), ('order_headers', 'shipVia', 'shippers'),
    ('order_details', 'orderID', 'order_headers'), ('order_details', 'productID', 'products'),
    ('employee_territories', 'employeeID', 'employees'), ('employee_territories', 'territoryID', 'territories')) AS declared
FROM matched m JOIN filled f ON m.t = f.t AND m.c = f.c JOIN filled p ON pt = p.t AND pc = p.c
WHERE 100 * matched_rows >= 95 * f.child_rows
