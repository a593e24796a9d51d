WITH b AS (
  SELECT DISTINCT l.orderID, l.productID FROM lines l JOIN first_orders o ON o.orderID = l.orderID
  WHERE l.productID IS NOT NULL),
n AS (SELECT count(DISTINCT orderID) AS n FROM b),
t AS (SELECT greatest(20, CAST(ceil(0.001 * n) AS BIGINT)) AS m FROM n),
s1 AS (SELECT [productID] AS items, count(*) AS support FROM b GROUP BY productID),
f1 AS (SELECT items[1] AS p FROM s1 WHERE support >= (SELECT m FROM t)),
bf AS (SELECT b.* FROM b JOIN f1 ON b.productID = f1.p),
s2 AS (SELECT [x.productID, y.productID] AS items, count(*) AS support
       FROM bf x JOIN bf y ON x.orderID = y.orderID AND x.productID < y.productID
       GROUP BY x.productID, y.productID),
s3 AS (SELECT [x.productID, y.productID, z.productID] AS items, count(*) AS support
       FROM bf x JOIN bf y ON x.orderID = y.orderID AND x.productID < y.productID
                 JOIN bf z ON z.orderID = x.orderID AND y.productID < z.productID
       GROUP BY x.productID, y.productID, z.productID),
alls AS (SELECT * FROM s1 UNION ALL SELECT * FROM s2 UNION ALL SELECT * FROM s3)
SELECT items, CAST(len(items) AS INTEGER) AS set_size, support, support / (SELECT n FROM n) AS support_share
FROM alls WHERE support >= (SELECT m FROM t)
