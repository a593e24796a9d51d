WITH pairs AS (SELECT DISTINCT employeeID, territoryID FROM employee_territories)
SELECT r.regionID, r.regionDescription,
       (SELECT count(*) FROM territories t WHERE t.regionID = r.regionID) AS territories,
       (SELECT count(DISTINCT p.employeeID) FROM pairs p JOIN territories t ON p.territoryID = t.territoryID
         WHERE t.regionID = r.regionID) AS employees,
       (SELECT count(*) FROM territories t WHERE t.regionID = r.regionID
          AND NOT EXISTS (SELECT 1 FROM pairs p WHERE p.territoryID = t.territoryID)) AS uncovered
FROM sales_regions r
