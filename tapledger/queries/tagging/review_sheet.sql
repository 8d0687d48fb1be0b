-- uses: keyed_reviews
WITH totals AS (
    SELECT clean_nm, item_sz, sum(sup_amt) AS amt,
        coalesce(string_agg(DISTINCT type_cd, ' ' ORDER BY type_cd), '') AS types
    FROM base_lines GROUP BY ALL
), barcodes AS (
    SELECT clean_nm, item_sz, barcode FROM base_lines GROUP BY clean_nm, item_sz, barcode
    QUALIFY row_number() OVER (PARTITION BY clean_nm, item_sz ORDER BY count(*) DESC, barcode NULLS FIRST) = 1
), proposals AS (
    SELECT clean_nm, item_sz, min(nullif(item, '')) AS item FROM keyed_reviews GROUP BY ALL
), sheet AS (
    SELECT t.*, if(d.item IS NULL, 'NEW', 'OLD') AS old_new, coalesce(d.item, p.item) AS item,
        coalesce(b.barcode, '') AS barcode
    FROM totals t JOIN barcodes b USING (clean_nm, item_sz) LEFT JOIN proposals p USING (clean_nm, item_sz)
        LEFT JOIN (FROM item_dictionary WHERE saw <> '안봄') d USING (clean_nm, item_sz)
), usual AS (
    SELECT barcode, item AS most_item FROM sheet WHERE item IS NOT NULL GROUP BY barcode, item
    QUALIFY row_number() OVER (PARTITION BY barcode ORDER BY count(*) DESC, item) = 1
)
SELECT clean_nm, item_sz, amt, old_new, item, barcode, most_item, coalesce(item <> most_item, false) AS is_minor, types
FROM sheet LEFT JOIN usual USING (barcode)
