WITH r AS (
  SELECT *, CAST(extracted_at AT TIME ZONE 'UTC' AS DATE) AS d FROM order_details
  WHERE orderID IS NOT NULL AND productID IS NOT NULL AND quantity IS NOT NULL)
SELECT DISTINCT b.orderID, b.productID, b.unitPrice, b.discount, a.quantity AS old_quantity,
       b.quantity AS new_quantity, b.extracted_at AS corrected_at
FROM r a JOIN r b ON a.orderID = b.orderID AND a.productID = b.productID
  AND a.unitPrice IS NOT DISTINCT FROM b.unitPrice AND a.discount IS NOT DISTINCT FROM b.discount
WHERE a.quantity <> b.quantity AND a.d < b.d
