-- Feed rows the report drops, with the first rule each fails.
SELECT * FROM (
  SELECT CASE WHEN ONLINE = 1 THEN 'Online' WHEN ONLINE = 0 THEN 'Offline' END AS feed,
         MAT_NO AS mat_no, PRICE AS unit_price, ORDER_CDATE AS sale_date, QUANTITY AS qty,
         CASE WHEN ORDER_CDATE IS NULL THEN 'no_date'
              WHEN ONLINE IS NULL OR ONLINE NOT IN (0, 1) THEN 'bad_flag'
              WHEN AMOUNT IS NULL OR AMOUNT <= 0 THEN 'amount_not_positive'
              WHEN MAT_NO IS NULL THEN 'no_sku'
              WHEN ONLINE = 1 AND WEB_NAME IS NULL THEN 'no_channel' END AS reason
  FROM order_data
  UNION ALL
  SELECT 'Sell-Out', mat_no, unit_price, CAST(sale_date AS TIMESTAMP), qty,
         CASE WHEN sale_date IS NULL THEN 'no_date'
              WHEN unit_price IS NULL OR unit_price <= 0 THEN 'price_not_positive'
              WHEN mat_no IS NULL THEN 'no_sku' END
  FROM md_sell_out
  UNION ALL
  SELECT 'Mattress', mat_no, unit_price, order_cdate, qty,
         CASE WHEN order_cdate IS NULL THEN 'no_date'
              WHEN unit_price IS NULL OR unit_price <= 0 THEN 'price_not_positive'
              WHEN mat_no IS NULL THEN 'no_sku' END
  FROM mtts_order
  UNION ALL
  SELECT 'Storefront', bill_mat_no, bill_unit_price, CAST(bill_date AS TIMESTAMP), bill_qty,
         CASE WHEN bill_date IS NULL THEN 'no_date'
              WHEN bill_unit_price IS NULL OR bill_unit_price <= 0 THEN 'price_not_positive'
              WHEN bill_mat_no IS NULL THEN 'no_sku' END
  FROM stf_order
  ) WHERE reason IS NOT NULL
