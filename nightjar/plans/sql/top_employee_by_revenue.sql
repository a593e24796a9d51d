SELECT t.month, t.employeeID, e.lastName || ', ' || e.firstName AS employeeName, t.total_gross_revenue
FROM (
  SELECT *, rank() OVER (PARTITION BY month ORDER BY total_gross_revenue DESC NULLS LAST) AS rk
  FROM (
    SELECT month, employeeID, CAST(sum(revenue) AS DECIMAL(38,6)) AS total_gross_revenue
    FROM month_lines GROUP BY month, employeeID)) t
JOIN employees e ON t.employeeID = e.employeeID
WHERE t.rk = 1
ORDER BY month NULLS FIRST, total_gross_revenue DESC NULLS LAST, employeeID
