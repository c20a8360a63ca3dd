-- Distinct materials and postings per production order.
SELECT PRODORDER AS prodorder, count(DISTINCT MATERIAL) AS n_materials, count(*) AS n_postings
FROM prod_ledger GROUP BY PRODORDER
