-- Units produced and sold per SKU over the ledger and all four sales tables.
WITH units AS (
  SELECT MATERIAL AS mat_no, QUANTITY AS made, 0 AS sold FROM prod_ledger
  UNION ALL SELECT MAT_NO, 0, QUANTITY FROM order_data
  UNION ALL SELECT mat_no, 0, qty FROM md_sell_out
  UNION ALL SELECT mat_no, 0, qty FROM mtts_order
  UNION ALL SELECT bill_mat_no, 0, bill_qty FROM stf_order
), sums AS (
  SELECT mat_no, sum(CAST(coalesce(made, 0) AS DECIMAL(30, 6))) AS made, sum(CAST(coalesce(sold, 0) AS DECIMAL(30, 6))) AS sold
  FROM units WHERE mat_no IS NOT NULL GROUP BY mat_no
)
SELECT mat_no, CAST(made AS DOUBLE) AS produced_qty, CAST(sold AS DOUBLE) AS sold_qty, CAST(made - sold AS DOUBLE) AS balance_qty FROM sums
