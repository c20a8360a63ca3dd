-- Valid, dated sale rows of all five feeds in one schema.
SELECT CASE WHEN ONLINE = 1 THEN 'Online' ELSE 'Offline' END AS feed,
       CASE WHEN ONLINE = 1 THEN WEB_NAME ELSE 'Offline' END AS channel,
       MAT_NO AS mat_no, PRICE AS unit_price, ORDER_CDATE AS sale_date, QUANTITY AS qty
FROM order_data
WHERE ORDER_CDATE IS NOT NULL
  AND ONLINE IN (0, 1) AND AMOUNT > 0
UNION ALL
SELECT 'Sell-Out', 'Sell-Out', mat_no, unit_price, CAST(sale_date AS TIMESTAMP), qty
FROM md_sell_out
WHERE sale_date IS NOT NULL AND unit_price > 0
UNION ALL
SELECT 'Mattress', 'Mattress', mat_no, unit_price, order_cdate, qty
FROM mtts_order
WHERE order_cdate IS NOT NULL AND unit_price > 0
UNION ALL
SELECT 'Storefront', 'Storefront', bill_mat_no, bill_unit_price, CAST(bill_date AS TIMESTAMP), bill_qty
FROM stf_order
WHERE bill_date IS NOT NULL AND bill_unit_price > 0
