WITH versions AS (SELECT DISTINCT ON (orderID, extracted_at) * FROM order_headers)
SELECT d.*, v.extracted_at AS version_at, v.customerID, v.employeeID, v.orderDate, v.shippedDate, v.shipVia, v.freight
FROM order_details d ASOF LEFT JOIN versions v ON d.orderID = v.orderID AND d.extracted_at >= v.extracted_at
