-- Distinct production orders per material.
SELECT MATERIAL AS material, count(DISTINCT PRODORDER) AS n_orders
FROM prod_ledger WHERE MATERIAL IS NOT NULL GROUP BY MATERIAL
