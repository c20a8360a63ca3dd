-- Order lines left out of baskets with the first reason.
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
SELECT c.order_no, c.material, c.sku, c.quantity,
       CASE WHEN c.material IS NULL THEN 'no_material'
            WHEN u.MATERIAL IS NULL THEN 'not_in_master'
            WHEN u.DESCRIPTION IS NULL THEN 'no_description' END AS reason
FROM canon c LEFT JOIN usable u ON u.MATERIAL = c.sku
WHERE c.material IS NULL OR u.MATERIAL IS NULL OR u.DESCRIPTION IS NULL
