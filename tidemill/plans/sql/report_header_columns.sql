-- Flattened two-row header: branch and unit per measure column.
{{with report_parts}}
SELECT *, branch_id || '/' || unit AS column_name FROM hcols
