-- Monthly web and shop prices without and with the rows that were loaded after the month had ended.
WITH rows AS (
  SELECT CAST(date_trunc('month', ORDER_CDATE) AS DATE) AS month,
         CASE WHEN ONLINE = 1 THEN 'Online' ELSE 'Offline' END AS feed,
         CASE WHEN ONLINE = 1 THEN WEB_NAME ELSE 'Offline' END AS channel,
         MAT_NO AS mat_no, PRICE AS price, CAST(coalesce(QUANTITY, 0) AS DECIMAL(38, 13)) AS qty,
         date_trunc('month', UPDATED_AT) > date_trunc('month', ORDER_CDATE) AS late
  FROM order_data
  WHERE ONLINE IN (0, 1) AND AMOUNT > 0 AND ORDER_CDATE IS NOT NULL AND MAT_NO IN (
    SELECT SKU_ID FROM product_master WHERE DIVISION_NAME IN (SELECT DIVISION_NAME FROM divisions)
  )
), modes AS (
  SELECT month, feed, channel, mat_no,
         arg_min(price, (-old_qty, price)) FILTER (old_rows > 0) AS old_mode_price, arg_min(price, (-new_qty, price)) AS new_mode_price
  FROM (
    SELECT month, feed, channel, mat_no, price, sum(qty) AS new_qty, coalesce(sum(qty) FILTER (NOT late), 0) AS old_qty,
           count(*) FILTER (NOT late) AS old_rows
    FROM rows WHERE price IS NOT NULL GROUP BY ALL
  ) GROUP BY ALL
), stats AS (
  SELECT month, feed, channel, mat_no, count(*) FILTER (late) AS late_rows,
         min(price) FILTER (NOT late) AS old_min_price, min(price) AS new_min_price,
         max(price) FILTER (NOT late) AS old_max_price, max(price) AS new_max_price,
         avg(price) FILTER (NOT late) AS old_avg_price, avg(price) AS new_avg_price,
         median(price) FILTER (NOT late) AS old_median_price, median(price) AS new_median_price
  FROM rows WHERE channel IS NOT NULL GROUP BY ALL
)
SELECT stats.*, old_mode_price, new_mode_price
FROM stats LEFT JOIN modes USING (month, feed, channel, mat_no) WHERE late_rows > 0
