-- The 1,000 most frequent baskets, ties by comma-joined labels.
WITH usable AS (
  SELECT MATERIAL, any_value(MATERIAL_REF) AS MATERIAL_REF, any_value(DESCRIPTION) AS DESCRIPTION
  FROM (SELECT DISTINCT MATERIAL, MATERIAL_REF, DESCRIPTION FROM material_master)
  GROUP BY MATERIAL HAVING count(*) = 1
), canon AS (
  SELECT l.ORDER_NO AS order_no, l.MATERIAL AS material,
         CASE WHEN l.MATERIAL IS NOT NULL THEN coalesce(u.MATERIAL_REF, l.MATERIAL) END AS sku,
         l.QUANTITY AS quantity
  FROM order_lines l LEFT JOIN usable u ON u.MATERIAL = l.MATERIAL
), items AS (
  SELECT c.order_no, c.sku, any_value(u.DESCRIPTION) AS description, sum(coalesce(c.quantity, 0)) AS quantity
  FROM canon c JOIN usable u ON u.MATERIAL = c.sku
  WHERE u.DESCRIPTION IS NOT NULL
  GROUP BY c.order_no, c.sku
), labelled AS (
  SELECT *, description || ' (' || sku || ')_ [' || CAST(trunc(quantity) AS BIGINT) || ']' AS label FROM items
), baskets AS (
  SELECT order_no, list(label ORDER BY sku) AS products, count(*)::INTEGER AS n_items FROM labelled GROUP BY order_no
), freq AS (
  SELECT products, count(*) AS order_count FROM baskets GROUP BY products
)
SELECT (row_number() OVER (ORDER BY order_count DESC, array_to_string(products, ',')))::INTEGER AS basket_rank,
       order_count, products
FROM freq
ORDER BY order_count DESC, array_to_string(products, ',')
LIMIT 1000
