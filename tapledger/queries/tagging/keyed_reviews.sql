-- The rows of the returned sheet that name a spelling, with the size as a number.
SELECT * REPLACE (try_cast(item_sz AS DOUBLE) AS item_sz)
FROM tag_reviews r
WHERE clean_nm IS NOT NULL AND regexp_full_match(r.item_sz, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
