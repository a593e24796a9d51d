WITH r AS (
  SELECT p.productID, CAST(coalesce(sum(ml.revenue), 0) AS DECIMAL(38,6)) AS revenue
  FROM products p LEFT JOIN month_lines ml ON ml.productID = p.productID
  GROUP BY p.productID),
c AS (
  SELECT *, coalesce(sum(revenue) OVER (ORDER BY revenue DESC, productID ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
         sum(revenue) OVER () AS total
  FROM r)
SELECT productID, revenue, CAST(before AS DECIMAL(38,6)) AS cumulative_before,
       CASE WHEN total <= 0 OR revenue <= 0 THEN 'C'
            WHEN before < 0.80 * total THEN 'A'
            WHEN before < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM c
