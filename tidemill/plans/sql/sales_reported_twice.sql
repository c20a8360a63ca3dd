-- Figures that several report sheets give for the same article, branch and period end.
SELECT shop_barcode, branch_id, sale_date, count(*) AS n_sheets, min(qty) AS low_qty, max(qty) AS high_qty,
       min(amount) AS low_amount, max(amount) AS high_amount,
       count(DISTINCT coalesce(CAST(qty AS VARCHAR), '-') || '/' || coalesce(CAST(amount AS VARCHAR), '-')) = 1 AS agree
FROM {{normalize_sales_report}}
GROUP BY shop_barcode, branch_id, sale_date HAVING count(*) > 1
