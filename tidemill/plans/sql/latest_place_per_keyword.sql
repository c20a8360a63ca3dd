-- Latest successful place record per keyword (outer blanks stripped, lower-cased).
WITH rec AS (
WITH p AS (
  SELECT page_id, keyword, url, share_url, fetched_at,
         nullif(regexp_extract(html, '<button[^>]*\sdata-item-id="address"[^>]*>', 0), '') AS atag,
         nullif(regexp_extract(html, '<button[^>]*\sdata-item-id="phone:tel[^"]*"[^>]*>', 0), '') AS ptag,
         nullif(regexp_extract(html, '<a\s[^>]*data-item-id="authority"[^>]*>', 0), '') AS stag
  FROM place_pages
), f AS (
  SELECT *,
         CASE WHEN position('@' IN url) > 0 THEN string_split(substr(url, position('@' IN url) + 1), ',') END AS parts,
         regexp_replace(replace(regexp_extract(atag, 'aria-label="([^"]*)"', 1), 'ที่อยู่: ', ''), '^\s+|\s+$', '', 'g') AS addr,
         regexp_replace(replace(replace(regexp_extract(ptag, 'aria-label="([^"]*)"', 1), 'โทรศัพท์:', ''), ' ', ''), '^\s+|\s+$', '', 'g') AS phone_txt,
         regexp_extract(stag, 'href="([^"]*)"', 1) AS site
  FROM p
), g AS (
  SELECT *, TRY_CAST(parts[1] AS DOUBLE) AS lat, TRY_CAST(parts[2] AS DOUBLE) AS lon FROM f
), h AS (
  SELECT *, CASE WHEN lat IS NULL OR lon IS NULL THEN 'bad_url' WHEN atag IS NULL THEN 'no_address' ELSE '' END AS error FROM g
)
SELECT page_id, keyword, fetched_at, error,
       CASE WHEN error = '' THEN lat END AS latitude,
       CASE WHEN error = '' THEN lon END AS longitude,
       CASE WHEN error = '' THEN addr ELSE '' END AS address,
       CASE WHEN error = '' AND regexp_full_match(string_split(addr, ' ')[-1], '\p{Nd}{5}') THEN string_split(addr, ' ')[-1]
            ELSE '' END AS postcode,
       CASE WHEN error = '' THEN (CASE WHEN ptag IS NOT NULL THEN phone_txt END) ELSE '' END AS phone,
       CASE WHEN error = '' THEN (CASE WHEN stag IS NOT NULL THEN site END) ELSE '' END AS website,
       CASE WHEN error = '' THEN share_url ELSE '' END AS map_url
FROM h
), keyed AS (
  SELECT lower(regexp_replace(keyword, '^\s+|\s+$', '', 'g')) AS keyword_key, * FROM rec WHERE error = ''
)
SELECT keyword_key, page_id, fetched_at, latitude, longitude, address, postcode, phone, website, map_url
FROM keyed
QUALIFY row_number() OVER (PARTITION BY keyword_key ORDER BY fetched_at DESC, page_id DESC) = 1
