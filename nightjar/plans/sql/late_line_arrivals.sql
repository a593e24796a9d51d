WITH first_dates AS (
  SELECT orderID, min(CAST(extracted_at AT TIME ZONE 'UTC' AS DATE)) AS first_date FROM order_headers GROUP BY orderID),
late AS (
  SELECT d.orderID, CAST(d.extracted_at AT TIME ZONE 'UTC' AS DATE) AS extract_date, f.first_date
  FROM order_details d JOIN first_dates f ON d.orderID = f.orderID)
SELECT extract_date, CAST(extract_date - first_date AS INTEGER) AS lag_days, count(*) AS lines, count(DISTINCT orderID) AS orders
FROM late WHERE extract_date > first_date GROUP BY extract_date, lag_days
