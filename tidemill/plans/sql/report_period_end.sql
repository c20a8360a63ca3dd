-- Period text and end date per sheet.
{{with report_parts}}
SELECT * FROM period
