SELECT t.month, t.employeeID, e.lastName || ', ' || e.firstName AS employeeName, t.total_gross_revenue
FROM (
  SELECT month, employeeID, CAST(sum(revenue) AS DECIMAL(38,6)) AS total_gross_revenue
  FROM month_lines GROUP BY month, employeeID) t
LEFT JOIN employees e ON t.employeeID = e.employeeID
