WITH l AS (
  SELECT ml.shipCountry, p.categoryID, ml.revenue FROM month_lines ml JOIN products p ON ml.productID = p.productID)
SELECT CAST(CASE grouping(shipCountry, categoryID) WHEN 0 THEN 0 WHEN 1 THEN 1 ELSE 2 END AS INTEGER) AS level,
       shipCountry, categoryID, count(*) AS lines, CAST(sum(revenue) AS DECIMAL(38,6)) AS gross_revenue
FROM l GROUP BY ROLLUP (shipCountry, categoryID)
