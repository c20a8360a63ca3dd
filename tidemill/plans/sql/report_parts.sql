-- The parts that queries over report sheets share: period lines, header columns, measures and errors.
WITH cells AS (
  SELECT DISTINCT ON (doc_id, sheet, row_idx, col_idx) * FROM report_cells
), hdr AS (
  SELECT doc_id, sheet, max(row_idx) AS hdr_row FROM cells
  WHERE col_idx = 0 AND starts_with(value, 'Article') GROUP BY ALL
), bounds AS (
  SELECT c.doc_id, c.sheet, h.hdr_row,
         min(c.col_idx) FILTER (WHERE starts_with(c.value, 'Sales')) AS first_sales, max(c.col_idx) AS last_col
  FROM cells c JOIN hdr h USING (doc_id, sheet) WHERE c.row_idx = h.hdr_row GROUP BY ALL
), mcols AS (
  SELECT doc_id, sheet, hdr_row, unnest(range(first_sales, last_col + 1)) AS col_idx
  FROM bounds WHERE first_sales IS NOT NULL
), branch AS (
  SELECT m.*, (SELECT a.value FROM cells a
               WHERE a.doc_id = m.doc_id AND a.sheet = m.sheet AND a.row_idx = m.hdr_row - 1 AND a.col_idx <= m.col_idx
               ORDER BY a.col_idx DESC LIMIT 1) AS braw
  FROM mcols m
), hcols AS (
  SELECT b.doc_id, b.sheet, b.col_idx::INTEGER AS col_idx,
         replace(replace(b.braw, 'Branch_Code:', ''), ' ', '') AS branch_id,
         CASE WHEN regexp_matches(replace(h.value, '.', ''), '\(.*?\)')
              THEN regexp_extract(replace(h.value, '.', ''), '\((.*?)\)', 1) END AS unit
  FROM branch b LEFT JOIN cells h ON h.doc_id = b.doc_id AND h.sheet = b.sheet AND h.row_idx = b.hdr_row AND h.col_idx = b.col_idx
), measures AS (
  SELECT c.doc_id, c.sheet, c.row_idx, a.value AS shop_barcode, hc.branch_id, hc.unit, TRY_CAST(c.value AS DOUBLE) AS value
  FROM cells c
  JOIN hcols hc USING (doc_id, sheet, col_idx)
  JOIN hdr h ON h.doc_id = c.doc_id AND h.sheet = c.sheet
  JOIN cells a ON a.doc_id = c.doc_id AND a.sheet = c.sheet AND a.row_idx = c.row_idx AND a.col_idx = 0 AND a.cell_type = 'int'
  WHERE c.row_idx > h.hdr_row AND NOT coalesce(contains(hc.branch_id, 'Total'), false)
), dups AS (
  SELECT doc_id, sheet, shop_barcode, branch_id, unit, count(*) AS n_cells FROM measures GROUP BY ALL HAVING count(*) > 1
), period AS (
  SELECT s.doc_id, s.sheet, p.period_text,
         CASE WHEN regexp_full_match(replace(array_to_string(string_split(p.period_text, '-')[-3:], '-'), ' ', ''),
                                     '[A-Za-z]{3}-[0-9]{1,2}-[0-9]{4}')
              THEN try_strptime(replace(array_to_string(string_split(p.period_text, '-')[-3:], '-'), ' ', ''), '%b-%d-%Y')::DATE
         END AS period_end
  FROM (SELECT DISTINCT doc_id, sheet FROM cells) s
  LEFT JOIN (SELECT doc_id, sheet, arg_min(value, row_idx) AS period_text FROM cells
             WHERE col_idx = 0 AND contains(value, 'Period') GROUP BY ALL) p USING (doc_id, sheet)
), errors AS (
  SELECT p.doc_id, p.sheet,
         CASE WHEN p.period_text IS NULL THEN 'no_period'
              WHEN p.period_end IS NULL THEN 'bad_date'
              WHEN b.first_sales IS NULL THEN 'no_header'
              WHEN EXISTS (SELECT 1 FROM dups d WHERE d.doc_id = p.doc_id AND d.sheet = p.sheet) THEN 'duplicate_measure'
         END AS reason
  FROM period p LEFT JOIN bounds b USING (doc_id, sheet)
)
