WITH versions AS (SELECT DISTINCT ON (orderID, extracted_at) * FROM order_headers),
numbered AS (SELECT *, row_number() OVER () AS n FROM order_details),
found AS (
  SELECT d.n, arg_min(v, v.extracted_at) AS v
  FROM numbered d JOIN versions v ON d.orderID = v.orderID
    AND v.extracted_at BETWEEN d.extracted_at - INTERVAL 8760 HOURS AND d.extracted_at + INTERVAL 720 HOURS
  GROUP BY d.n
)
SELECT d.* EXCLUDE (n), f.v.customerID, f.v.employeeID, f.v.orderDate,
       CASE WHEN f.n IS NOT NULL THEN greatest(d.extracted_at, f.v.extracted_at) END AS completed_at
FROM numbered d LEFT JOIN found f ON d.n = f.n
