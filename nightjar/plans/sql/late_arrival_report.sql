WITH r AS (SELECT orderID, orderDate, CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS extract_date FROM order_headers),
f AS (SELECT orderID, min(extract_date) AS extract_date FROM r GROUP BY orderID),
n AS (SELECT extract_date, count(*) AS new_orders FROM f GROUP BY extract_date)
SELECT r.extract_date, count(*) AS rows, coalesce(any_value(n.new_orders), 0) AS new_orders,
       count(*) FILTER (WHERE r.orderDate IS NOT NULL AND r.extract_date - r.orderDate > 7) AS late_rows,
       CAST(max(r.extract_date - r.orderDate) AS INTEGER) AS max_lag_days
FROM r LEFT JOIN n ON n.extract_date = r.extract_date
GROUP BY r.extract_date
