-- Article, branch and unit reported more than once per sheet.
{{with report_parts}}
SELECT * FROM dups
