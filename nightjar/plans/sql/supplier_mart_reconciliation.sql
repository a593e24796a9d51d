WITH judged AS (
  SELECT strftime(date_trunc('month', o.orderDate), '%Y-%m-%d') AS month, l.revenue,
         CASE WHEN o.orderID IS NULL THEN 'no_order' WHEN p.productID IS NULL THEN 'no_product'
              WHEN s.supplierID IS NULL THEN 'no_supplier' WHEN l.revenue IS NULL THEN 'no_revenue' ELSE 'counted' END AS outcome
  FROM lines l LEFT JOIN first_orders o ON l.orderID = o.orderID
  LEFT JOIN products p ON l.productID = p.productID
  LEFT JOIN suppliers s ON p.supplierID = s.supplierID)
SELECT month, outcome, count(*) AS lines, CAST(sum(revenue) AS DECIMAL(38,6)) AS revenue FROM judged GROUP BY month, outcome
