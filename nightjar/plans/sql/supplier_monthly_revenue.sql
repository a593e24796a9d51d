SELECT ml.month, p.supplierID, s.companyName AS supplierName,
       CAST(sum(ml.revenue) AS DECIMAL(38,6)) AS total_gross_revenue
FROM month_lines ml
JOIN products p ON ml.productID = p.productID
JOIN suppliers s ON p.supplierID = s.supplierID
GROUP BY ml.month, p.supplierID, s.companyName
ORDER BY month NULLS FIRST, total_gross_revenue DESC NULLS LAST, supplierID
