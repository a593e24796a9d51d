SELECT CAST(extracted_at AT TIME ZONE 'UTC' AS DATE)::TIMESTAMP AT TIME ZONE 'UTC' AS window_start,
       (CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) + 1)::TIMESTAMP AT TIME ZONE 'UTC' AS window_end,
       count(*) AS lines,
       CAST(sum(CAST((unitPrice - round(unitPrice * discount, 6)) * quantity AS DECIMAL(38,6))) AS DECIMAL(38,6)) AS gross_revenue
FROM order_details GROUP BY CAST(extracted_at AT TIME ZONE 'UTC' AS DATE)
