WITH per_order AS (
  SELECT o.orderID, o.shipCountry, o.freight, sum(l.revenue) AS revenue
  FROM current_orders o LEFT JOIN lines l ON l.orderID = o.orderID
  GROUP BY o.orderID, o.shipCountry, o.freight)
SELECT shipCountry, count(*) AS orders, CAST(sum(freight) AS DECIMAL(28,4)) AS freight,
       CAST(sum(revenue) AS DECIMAL(38,6)) AS gross_revenue,
       CASE WHEN sum(freight) IS NULL OR sum(revenue) IS NULL OR sum(revenue) = 0 THEN NULL
            ELSE CAST(sum(freight) AS DOUBLE) / CAST(sum(revenue) AS DOUBLE) END AS freight_ratio
FROM per_order GROUP BY shipCountry
