WITH b AS (
  SELECT DISTINCT l.orderID, l.productID FROM lines l JOIN first_orders o ON o.orderID = l.orderID
  WHERE l.productID IS NOT NULL),
n AS (SELECT count(DISTINCT orderID) AS n FROM b),
single AS (SELECT productID, count(*) AS c FROM b GROUP BY productID),
pair AS (
  SELECT x.productID AS product_a, y.productID AS product_b, count(*) AS both
  FROM b x JOIN b y ON x.orderID = y.orderID AND x.productID < y.productID
  GROUP BY x.productID, y.productID HAVING count(*) >= 20)
SELECT p.product_a, p.product_b, p.both, sa.c AS with_a, sb.c AS with_b,
       p.both / sa.c AS confidence_a_to_b, p.both / sb.c AS confidence_b_to_a,
       CAST(p.both AS DOUBLE) * (SELECT n FROM n) / (CAST(sa.c AS DOUBLE) * sb.c) AS lift
FROM pair p JOIN single sa ON sa.productID = p.product_a JOIN single sb ON sb.productID = p.product_b
