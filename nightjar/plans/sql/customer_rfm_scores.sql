WITH per_order AS (
  SELECT o.orderID, o.customerID, o.orderDate, sum(l.revenue) AS revenue
  FROM first_orders o LEFT JOIN lines l ON l.orderID = o.orderID
  GROUP BY o.orderID, o.customerID, o.orderDate),
as_of_day AS (SELECT max(orderDate) + 1 AS as_of FROM first_orders),
m AS (
  SELECT p.customerID, CAST((SELECT as_of FROM as_of_day) - max(p.orderDate) AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(coalesce(sum(p.revenue), 0) AS DECIMAL(38,6)) AS monetary
  FROM per_order p WHERE p.customerID IN (SELECT customerID FROM customers)
  GROUP BY p.customerID HAVING max(p.orderDate) IS NOT NULL),
n AS (SELECT count(*) AS n FROM m)
SELECT a.customerID, a.recency_days, a.frequency, a.monetary,
  CAST(1 + floor(5 * (SELECT count(*) FROM m b WHERE b.recency_days > a.recency_days) / (SELECT n FROM n)) AS INTEGER) AS r_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM m b WHERE b.frequency < a.frequency) / (SELECT n FROM n)) AS INTEGER) AS f_score,
  CAST(1 + floor(5 * (SELECT count(*) FROM m b WHERE b.monetary < a.monetary) / (SELECT n FROM n)) AS INTEGER) AS m_score
FROM m a
