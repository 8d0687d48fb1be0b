WITH totals AS (SELECT clean_nm, item_sz, sum(sup_amt) AS amt, avg(item_up) AS item_up FROM base_lines GROUP BY ALL),
barcodes AS (
    SELECT clean_nm, item_sz, barcode FROM base_lines WHERE barcode IS NOT NULL GROUP BY clean_nm, item_sz, barcode
    QUALIFY row_number() OVER (PARTITION BY clean_nm, item_sz ORDER BY count(DISTINCT sup_rgno) DESC, barcode) = 1
), types AS (
    SELECT clean_nm, item_sz, type_cd FROM base_lines WHERE type_cd <> '03' GROUP BY clean_nm, item_sz, type_cd
    QUALIFY row_number() OVER (PARTITION BY clean_nm, item_sz ORDER BY count(DISTINCT sup_rgno) DESC, type_cd) = 1
)
SELECT t.*, coalesce(b.barcode, '') AS barcode, coalesce(y.type_cd, '') AS type_cd, d.item IS NULL AS is_new,
    coalesce(d.saw, '안봄') AS saw, if(d.item IS NULL, '202210', coalesce(d.wr_dt, '')) AS wr_dt
FROM totals t LEFT JOIN barcodes b USING (clean_nm, item_sz) LEFT JOIN types y USING (clean_nm, item_sz)
    LEFT JOIN item_dictionary d USING (clean_nm, item_sz)
