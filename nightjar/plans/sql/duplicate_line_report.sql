SELECT orderID, productID, unitPrice, quantity, discount, count(*) AS copies,
       count(DISTINCT CAST(extracted_at AT TIME ZONE 'UTC' AS DATE)) AS extract_dates,
       count(*) - count(DISTINCT CAST(extracted_at AT TIME ZONE 'UTC' AS DATE)) AS same_extract_copies,
       min(extracted_at) AS first_extracted_at
FROM order_details GROUP BY orderID, productID, unitPrice, quantity, discount HAVING count(*) >= 2
