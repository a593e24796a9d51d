SELECT productID, count(*) AS lines, count(*) FILTER (WHERE discount > 0) AS discounted_lines,
       CAST(sum(unitPrice * quantity) AS DECIMAL(38,6)) AS list_revenue,
       CAST(sum(revenue) AS DECIMAL(38,6)) AS net_revenue,
       CAST(sum(unitPrice * quantity - revenue) FILTER (WHERE revenue IS NOT NULL) AS DECIMAL(38,6)) AS discount_given
FROM lines GROUP BY productID
