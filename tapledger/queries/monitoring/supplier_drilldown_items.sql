-- uses: built_base, liquor_lines
WITH viewed AS (
    SELECT 'sold_before' AS "view", item_nm, sup_amt FROM liquor_lines
    WHERE wr_dt = '202212' AND sup_rgno = '0000000001'
    UNION ALL
    SELECT 'sold_now', item_nm, sup_amt FROM invoice_lines
    WHERE feed = 'dti' AND wr_dt = '202301' AND sup_rgno = '0000000001' AND item_nm IS NOT NULL
    UNION ALL
    SELECT 'bought_now', item_nm, sup_amt FROM liquor_lines
    WHERE wr_dt = '202301'
        AND byr_rgno IN (SELECT byr_rgno FROM built_base WHERE wr_dt = '202212' AND sup_rgno = '0000000001')
)
SELECT "view", item_nm, count(*) AS line_cnt, coalesce(sum(sup_amt), 0) AS amt,
    (rank() OVER (PARTITION BY "view" ORDER BY amt DESC))::INT AS place
FROM viewed
GROUP BY "view", item_nm
QUALIFY place <= 10
