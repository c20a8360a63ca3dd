-- SKUs with different mode prices in the channels of one month, over the conformed feeds.
WITH feeds AS (
  SELECT CASE ONLINE WHEN 1 THEN 'Online' ELSE 'Offline' END AS feed, CASE ONLINE WHEN 1 THEN WEB_NAME ELSE 'Offline' END AS channel,
         MAT_NO AS mat_no, PRICE AS price, ORDER_CDATE::DATE AS day, QUANTITY AS qty
  FROM order_data WHERE ONLINE IN (0, 1) AND AMOUNT > 0
  UNION ALL SELECT 'Sell-Out', 'Sell-Out', mat_no, unit_price, sale_date, qty FROM md_sell_out WHERE unit_price > 0
  UNION ALL SELECT 'Mattress', 'Mattress', mat_no, unit_price, order_cdate::DATE, qty FROM mtts_order WHERE unit_price > 0
  UNION ALL SELECT 'Storefront', 'Storefront', bill_mat_no, bill_unit_price, bill_date, bill_qty FROM stf_order WHERE bill_unit_price > 0
), sums AS (
  SELECT date_trunc('month', day)::DATE AS month, feed, channel, mat_no, price, sum(coalesce(qty, 0)::DECIMAL(28, 10)) AS q
  FROM feeds WHERE day IS NOT NULL AND channel IS NOT NULL AND mat_no IS NOT NULL AND price IS NOT NULL GROUP BY ALL
), modes AS (
  SELECT month, feed, channel, mat_no, arg_min(price, (-q, price)) AS price FROM sums GROUP BY ALL
)
SELECT month, mat_no, count(*) AS n_channels,
       min(price) AS low_price, arg_min(feed, (price, feed, channel)) AS low_feed, arg_min(channel, (price, feed, channel)) AS low_channel,
       max(price) AS high_price, arg_min(feed, (-price, feed, channel)) AS high_feed, arg_min(channel, (-price, feed, channel)) AS high_channel,
       CASE WHEN min(price) > 0 THEN 100 * (max(price) - min(price)) / min(price) END AS gap_pct
FROM modes GROUP BY month, mat_no HAVING count(*) > 1
