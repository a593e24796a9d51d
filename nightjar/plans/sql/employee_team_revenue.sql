WITH RECURSIVE walk(employeeID, managerID, path) AS (
  SELECT employeeID, reportsTo, [employeeID, reportsTo] FROM employees WHERE reportsTo IS NOT NULL
  UNION ALL
  SELECT w.employeeID, e.reportsTo, list_append(w.path, e.reportsTo)
  FROM walk w JOIN employees e ON e.employeeID = w.managerID
  WHERE e.reportsTo IS NOT NULL AND NOT list_contains(w.path, e.reportsTo)
),
own AS (
  SELECT e.employeeID, CAST(coalesce(sum(l.revenue), 0) AS DECIMAL(38,6)) AS own_revenue
  FROM employees e LEFT JOIN first_orders o ON o.employeeID = e.employeeID LEFT JOIN lines l ON l.orderID = o.orderID
  GROUP BY e.employeeID),
team AS (
  SELECT w.managerID AS employeeID, count(*) AS n, sum(own.own_revenue) AS rev
  FROM walk w JOIN own ON own.employeeID = w.employeeID GROUP BY w.managerID)
SELECT own.employeeID, own.own_revenue, 1 + coalesce(team.n, 0) AS team_size,
       CAST(own.own_revenue + coalesce(team.rev, 0) AS DECIMAL(38,6)) AS team_revenue
FROM own LEFT JOIN team ON team.employeeID = own.employeeID
