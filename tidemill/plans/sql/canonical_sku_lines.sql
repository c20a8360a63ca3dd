-- Order lines with retired codes replaced by their reference code, one hop.
WITH usable AS (
  SELECT MATERIAL, any_value(MATERIAL_REF) AS MATERIAL_REF, any_value(DESCRIPTION) AS DESCRIPTION
  FROM (SELECT DISTINCT MATERIAL, MATERIAL_REF, DESCRIPTION FROM material_master)
  GROUP BY MATERIAL HAVING count(*) = 1
), canon AS (
  SELECT l.ORDER_NO AS order_no, l.MATERIAL AS material,
         CASE WHEN l.MATERIAL IS NOT NULL THEN coalesce(u.MATERIAL_REF, l.MATERIAL) END AS sku,
         l.QUANTITY AS quantity
  FROM order_lines l LEFT JOIN usable u ON u.MATERIAL = l.MATERIAL
)
SELECT * FROM canon
