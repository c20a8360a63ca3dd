-- Every earlier positive of the same order and magnitude for each negative.
SELECT m.PRODORDER AS prodorder, m.ID AS minus_id, p.ID AS plus_id, p.QUANTITY AS quantity
FROM prod_ledger m JOIN prod_ledger p
  ON p.PRODORDER = m.PRODORDER AND p.QUANTITY = -m.QUANTITY AND p.ID < m.ID
WHERE m.QUANTITY < 0
