-- Material codes on more than one master row.
SELECT MATERIAL AS material, count(*) AS n_rows,
       count(DISTINCT (MATERIAL_REF, DESCRIPTION)) AS n_versions,
       count(DISTINCT (MATERIAL_REF, DESCRIPTION)) > 1 AS conflicting
FROM material_master GROUP BY MATERIAL HAVING count(*) > 1
