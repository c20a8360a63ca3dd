-- SKU pairs of one order, and how much more often they meet than by chance.
WITH usable AS (
  SELECT MATERIAL, any_value(MATERIAL_REF) AS MATERIAL_REF, any_value(DESCRIPTION) AS DESCRIPTION
  FROM (SELECT DISTINCT MATERIAL, MATERIAL_REF, DESCRIPTION FROM material_master)
  GROUP BY MATERIAL HAVING count(*) = 1
), held AS (
  SELECT DISTINCT l.ORDER_NO AS order_no, s.MATERIAL AS sku
  FROM order_lines l
  LEFT JOIN usable r ON r.MATERIAL = l.MATERIAL
  JOIN usable s ON s.MATERIAL = coalesce(r.MATERIAL_REF, l.MATERIAL)
  WHERE l.MATERIAL IS NOT NULL AND s.DESCRIPTION IS NOT NULL
), per_sku AS (
  SELECT sku, count(*) AS n FROM held GROUP BY sku
), pairs AS (
  SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) AS n_both
  FROM held a JOIN held b ON a.order_no = b.order_no AND a.sku < b.sku
  GROUP BY ALL
)
SELECT sku_a, sku_b, n_both, a.n AS n_a, b.n AS n_b,
       n_both::DOUBLE * (SELECT count(DISTINCT order_no) FROM held) / (a.n::DOUBLE * b.n) AS lift
FROM pairs JOIN per_sku a ON a.sku = sku_a JOIN per_sku b ON b.sku = sku_b
