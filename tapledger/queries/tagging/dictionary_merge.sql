-- uses: keyed_reviews
WITH merged AS (
    SELECT DISTINCT clean_nm, item_sz, coalesce(item, '') AS item, coalesce(saw, '봄') AS saw,
        coalesce(wr_dt, '') AS wr_dt, coalesce(barcode, '') AS barcode,
        coalesce(if(length(type_cd) = 1, '0' || type_cd, type_cd), '') AS type_cd,
        try_cast(regexp_extract(item_up, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') AS DOUBLE) AS item_up,
        try_cast(regexp_extract(amt, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *$') AS DOUBLE) AS amt, 'review' AS origin
    FROM keyed_reviews
    UNION ALL BY NAME
    SELECT *, 'kept' AS origin FROM item_dictionary ANTI JOIN keyed_reviews USING (clean_nm, item_sz)
)
SELECT *, count(*) OVER (PARTITION BY clean_nm, item_sz) > 1 AS conflict FROM merged
