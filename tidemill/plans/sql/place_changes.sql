-- Fields of a place that differ from its page before.
WITH good AS (
  SELECT lower(regexp_replace(r.keyword, '^\s+|\s+$', '', 'g')) AS keyword_key, r.*, fetched_at
  FROM {{extract_places}} r JOIN place_pages USING (page_id) WHERE error = ''
), fields AS (
  SELECT keyword_key, page_id, fetched_at, 'address' AS field, address AS value FROM good
  UNION ALL SELECT keyword_key, page_id, fetched_at, 'phone', phone FROM good
  UNION ALL SELECT keyword_key, page_id, fetched_at, 'website', website FROM good
), compared AS (
  SELECT *, lag(value) OVER w AS old_value, row_number() OVER w AS n
  FROM fields WINDOW w AS (PARTITION BY keyword_key, field ORDER BY fetched_at, page_id)
)
SELECT keyword_key, page_id, fetched_at AS changed_at, field, old_value, value AS new_value
FROM compared WHERE n > 1 AND old_value IS DISTINCT FROM value
