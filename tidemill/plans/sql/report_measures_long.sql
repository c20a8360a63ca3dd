-- Every present figure of article rows in non-Total measure columns.
{{with report_parts}}
SELECT * FROM measures
