-- Tidy rows per sheet, article and branch.
{{with report_parts}}
SELECT m.doc_id, m.sheet, m.shop_barcode, m.branch_id,
       max(m.value) FILTER (WHERE m.unit = 'Qty') AS qty,
       max(m.value) FILTER (WHERE m.unit = 'THB') AS amount,
       any_value(p.period_end) AS sale_date
FROM measures m JOIN period p USING (doc_id, sheet)
WHERE (m.doc_id, m.sheet) NOT IN (SELECT (doc_id, sheet) FROM errors WHERE reason IS NOT NULL)
GROUP BY m.doc_id, m.sheet, m.shop_barcode, m.branch_id
