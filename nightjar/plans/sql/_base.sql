-- Shared definitions (DuckDB dialect): first order versions, first-delivered
-- lines and exact line revenue.  Included at the top of the mart queries.
first_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY orderID ORDER BY extracted_at) AS rn
    FROM order_headers) WHERE rn = 1
),
current_orders AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY orderID ORDER BY extracted_at DESC) AS rn
    FROM order_headers) WHERE rn = 1
),
lines AS (
  SELECT orderID, productID, unitPrice, quantity, discount, extracted_at,
         CAST((unitPrice - round(unitPrice * discount, 6)) * quantity AS DECIMAL(38,6)) AS revenue
  FROM (
    SELECT *,
           CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS xd,
           min(CAST(extracted_at AT TIME ZONE 'UTC' AS DATE))
             OVER (PARTITION BY orderID, productID, unitPrice, quantity, discount) AS first_xd
    FROM order_details) WHERE xd = first_xd
),
month_lines AS (
  SELECT l.*, o.orderDate, o.employeeID, o.customerID, o.shipCountry,
         strftime(date_trunc('month', o.orderDate), '%Y-%m-%d') AS month
  FROM lines l JOIN first_orders o ON l.orderID = o.orderID
)
