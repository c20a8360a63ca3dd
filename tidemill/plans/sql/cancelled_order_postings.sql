-- All postings of orders with at least one negative posting.
SELECT * FROM prod_ledger
WHERE PRODORDER IN (SELECT PRODORDER FROM prod_ledger WHERE QUANTITY < 0)
