-- Per cancelled order: postings, cancellations, matched, orphans, net quantity.
WITH rows AS (
  SELECT ID, PRODORDER, abs(QUANTITY) AS mag, CASE WHEN QUANTITY > 0 THEN 1 ELSE -1 END AS s
  FROM prod_ledger WHERE QUANTITY IS NOT NULL AND QUANTITY <> 0
), scan AS (
  SELECT *, sum(s) OVER w AS bal,
         sum(CASE WHEN s > 0 THEN 1 ELSE 0 END) OVER w AS n_plus,
         sum(CASE WHEN s < 0 THEN 1 ELSE 0 END) OVER w AS n_minus
  FROM rows WINDOW w AS (PARTITION BY PRODORDER, mag ORDER BY ID ROWS UNBOUNDED PRECEDING)
), scan2 AS (
  SELECT *, greatest(0, -min(bal) OVER (PARTITION BY PRODORDER, mag ORDER BY ID ROWS UNBOUNDED PRECEDING)) AS orphans,
         coalesce(greatest(0, -min(bal) OVER (PARTITION BY PRODORDER, mag ORDER BY ID
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)), 0) AS orphans_before
  FROM scan
), minus AS (
  SELECT PRODORDER, mag, ID AS minus_id, CASE WHEN orphans = orphans_before THEN n_minus - orphans END AS rk
  FROM scan2 WHERE s < 0
), plus AS (
  SELECT PRODORDER, mag, n_plus AS rk, ID AS plus_id FROM scan2 WHERE s > 0
), pairs AS (
  SELECT m.PRODORDER AS prodorder, m.minus_id, p.plus_id
  FROM minus m LEFT JOIN plus p ON p.PRODORDER = m.PRODORDER AND p.mag = m.mag AND p.rk = m.rk
), claims AS (
  SELECT minus_id AS ID, 'minus' AS role FROM pairs WHERE plus_id IS NOT NULL
  UNION ALL
  SELECT plus_id, 'plus' FROM pairs WHERE plus_id IS NOT NULL
), cancelled AS (
  SELECT DISTINCT PRODORDER FROM prod_ledger WHERE QUANTITY < 0
)
SELECT l.PRODORDER AS prodorder, count(*) AS n_postings,
       count(*) FILTER (WHERE l.QUANTITY < 0) AS n_cancellations,
       count(*) FILTER (WHERE c.role = 'minus') AS n_matched,
       count(*) FILTER (WHERE l.QUANTITY < 0) - count(*) FILTER (WHERE c.role = 'minus') AS n_orphans,
       coalesce(sum(coalesce(l.QUANTITY, 0)) FILTER (WHERE c.role IS NULL), 0) AS net_quantity
FROM prod_ledger l LEFT JOIN claims c USING (ID)
WHERE l.PRODORDER IN (SELECT PRODORDER FROM cancelled)
GROUP BY l.PRODORDER
