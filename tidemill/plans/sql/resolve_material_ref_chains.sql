-- Final code and hops per usable material, NULL on a cycle.
WITH RECURSIVE usable AS (
  SELECT MATERIAL, any_value(MATERIAL_REF) AS MATERIAL_REF, any_value(DESCRIPTION) AS DESCRIPTION
  FROM (SELECT DISTINCT MATERIAL, MATERIAL_REF, DESCRIPTION FROM material_master)
  GROUP BY MATERIAL HAVING count(*) = 1
), edge AS (
  SELECT MATERIAL AS node, MATERIAL_REF AS nxt FROM usable
  WHERE MATERIAL_REF IS NOT NULL AND MATERIAL_REF <> MATERIAL
), walk(start, cur, hops, path, cyc) AS (
  SELECT MATERIAL, MATERIAL, 0, [MATERIAL], false FROM usable
  UNION ALL
  SELECT w.start, e.nxt, w.hops + 1, list_append(w.path, e.nxt), list_contains(w.path, e.nxt)
  FROM walk w JOIN edge e ON e.node = w.cur
  WHERE NOT w.cyc
), last AS (
  SELECT start, arg_max(cur, hops) AS cur, max(hops) AS hops, bool_or(cyc) AS cyc FROM walk GROUP BY start
)
SELECT start AS material, CASE WHEN NOT cyc THEN cur END AS root_material,
       CASE WHEN NOT cyc THEN hops END::INTEGER AS hops
FROM last
