-- Month-over-month change of the weighted mode price per feed, channel and SKU.
WITH monthly AS (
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
  SELECT date_trunc('month', sale_date)::DATE AS month, * FROM conformed WHERE channel IS NOT NULL AND mat_no IS NOT NULL
), stats AS (
  SELECT month, feed, channel, mat_no, min(unit_price) AS min_price, max(unit_price) AS max_price,
         sum(replace(CAST(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38,13)) AS VARCHAR), '.', '')::HUGEINT) AS su, count(unit_price) AS n
  FROM keyed GROUP BY ALL
), ranked AS (
  SELECT month, feed, channel, mat_no, unit_price, row_number() OVER (PARTITION BY month, feed, channel, mat_no ORDER BY unit_price) AS rn,
         count(*) OVER (PARTITION BY month, feed, channel, mat_no) AS cnt
  FROM keyed WHERE unit_price IS NOT NULL
), med AS (
  SELECT month, feed, channel, mat_no, sum(replace(CAST(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38,13)) AS VARCHAR), '.', '')::HUGEINT) FILTER (WHERE rn = (cnt + 1) // 2)
            + sum(replace(CAST(CAST(CAST(unit_price AS VARCHAR) AS DECIMAL(38,13)) AS VARCHAR), '.', '')::HUGEINT) FILTER (WHERE rn = cnt // 2 + 1) AS mu
  FROM ranked GROUP BY ALL
), sums AS (
  SELECT month, feed, channel, mat_no, unit_price, sum(coalesce(qty, 0)) AS q
  FROM keyed WHERE unit_price IS NOT NULL GROUP BY ALL
), modes AS (
  SELECT month, feed, channel, mat_no, arg_min(unit_price, (-q, unit_price)) AS mode_price FROM sums GROUP BY ALL
)
SELECT s.month, s.feed, s.channel, p.DIVISION_NAME AS division, s.mat_no, p.SHORTNAME AS mat_desc,
       round_even(s.min_price * 100, 0) / 100 AS min_price,
       round_even(s.max_price * 100, 0) / 100 AS max_price,
       CASE WHEN s.n > 0 THEN ((s.su) // (s.n * 100000000000) + CASE WHEN 2 * ((s.su) % (s.n * 100000000000)) > (s.n * 100000000000) OR (2 * ((s.su) % (s.n * 100000000000)) = (s.n * 100000000000) AND ((s.su) // (s.n * 100000000000)) % 2 = 1) THEN 1 ELSE 0 END)::DOUBLE / 100 END AS avg_price,
       ((m.mu) // (200000000000) + CASE WHEN 2 * ((m.mu) % (200000000000)) > (200000000000) OR (2 * ((m.mu) % (200000000000)) = (200000000000) AND ((m.mu) // (200000000000)) % 2 = 1) THEN 1 ELSE 0 END)::DOUBLE / 100 AS median_price,
       round_even(o.mode_price * 100, 0) / 100 AS mode_price
FROM stats s
LEFT JOIN med m USING (month, feed, channel, mat_no)
LEFT JOIN modes o USING (month, feed, channel, mat_no)
JOIN product_master p ON p.SKU_ID = s.mat_no
WHERE p.DIVISION_NAME IN (SELECT DIVISION_NAME FROM divisions)
)
SELECT month, feed, channel, mat_no, mode_price,
       lag(month) OVER w AS prev_month,
       lag(mode_price) OVER w AS prev_mode_price,
       round_even((mode_price - lag(mode_price) OVER w) * 100, 0) / 100 AS mode_change
FROM monthly
WINDOW w AS (PARTITION BY feed, channel, mat_no ORDER BY month)
