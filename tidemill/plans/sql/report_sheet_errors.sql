-- Sheets that cannot be normalised with the first reason.
{{with report_parts}}
SELECT * FROM errors WHERE reason IS NOT NULL
