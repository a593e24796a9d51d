SELECT shipVia, strftime(date_trunc('month', orderDate), '%Y-%m-%d') AS month, count(*) AS orders,
       count(shippedDate) AS shipped, avg(CAST(shippedDate - orderDate AS DOUBLE)) AS avg_days_to_ship,
       count(*) FILTER (WHERE shippedDate IS NOT NULL AND requiredDate IS NOT NULL AND shippedDate > requiredDate) AS late,
       count(*) - count(shippedDate) AS unshipped
FROM current_orders GROUP BY shipVia, month
