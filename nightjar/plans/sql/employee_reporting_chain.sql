WITH RECURSIVE walk(employeeID, managerID, depth, path) AS (
  SELECT employeeID, reportsTo, 1, [employeeID, reportsTo] FROM employees WHERE reportsTo IS NOT NULL
  UNION ALL
  SELECT w.employeeID, e.reportsTo, w.depth + 1, list_append(w.path, e.reportsTo)
  FROM walk w JOIN employees e ON e.employeeID = w.managerID
  WHERE e.reportsTo IS NOT NULL AND NOT list_contains(w.path, e.reportsTo)
)
SELECT w.employeeID, w.managerID, CAST(w.depth AS INTEGER) AS depth, t.top_managerID
FROM walk w JOIN (SELECT employeeID, arg_max(managerID, depth) AS top_managerID FROM walk GROUP BY employeeID) t
  ON t.employeeID = w.employeeID
