-- Unrounded count, min, mean, median and max of price per feed, channel and SKU over every dated row.
-- Mean and median are taken on exact decimal prices.
WITH conformed AS (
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
), keyed AS (
  SELECT * FROM conformed WHERE channel IS NOT NULL AND mat_no IS NOT NULL
), ranked AS (
  SELECT feed, channel, mat_no, unit_price,
         row_number() OVER (PARTITION BY feed, channel, mat_no ORDER BY unit_price) AS rn,
         count(*) OVER (PARTITION BY feed, channel, mat_no) AS cnt
  FROM keyed WHERE unit_price IS NOT NULL
), med AS (
  SELECT feed, channel, mat_no,
         (sum(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(25,13))) FILTER (WHERE rn = (cnt + 1) // 2)
          + sum(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(25,13))) FILTER (WHERE rn = cnt // 2 + 1)) / 2 AS median_price
  FROM ranked GROUP BY ALL
)
SELECT k.feed, k.channel, k.mat_no, count(*) AS n_rows, min(k.unit_price) AS min_price,
       sum(CAST(CAST(k.unit_price AS VARCHAR) AS DECIMAL(25,13))) / count(k.unit_price) AS avg_price,
       any_value(m.median_price) AS median_price, max(k.unit_price) AS max_price
FROM keyed k LEFT JOIN med m USING (feed, channel, mat_no)
GROUP BY k.feed, k.channel, k.mat_no
