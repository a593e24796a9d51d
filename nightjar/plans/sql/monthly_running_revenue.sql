WITH m AS (
  SELECT month, CAST(sum(revenue) AS DECIMAL(38,6)) AS month_revenue
  FROM month_lines WHERE month IS NOT NULL GROUP BY month)
SELECT month, month_revenue,
       CAST(sum(month_revenue) OVER (PARTITION BY substr(month, 1, 4) ORDER BY month
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,6)) AS year_to_date
FROM m
