WITH act AS (
  SELECT DISTINCT customerID, date_trunc('month', orderDate) AS m FROM first_orders
  WHERE customerID IS NOT NULL AND orderDate IS NOT NULL),
coh AS (SELECT customerID, min(m) AS c FROM act GROUP BY customerID),
sizes AS (SELECT c, count(*) AS cohort_size FROM coh GROUP BY c)
SELECT strftime(coh.c, '%Y-%m-%d') AS cohort,
       CAST(datediff('month', coh.c, act.m) AS INTEGER) AS months_since,
       s.cohort_size, count(*) AS active, count(*) / s.cohort_size AS retention
FROM act JOIN coh USING (customerID) JOIN sizes s ON s.c = coh.c
GROUP BY coh.c, act.m, s.cohort_size
