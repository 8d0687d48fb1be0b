-- uses: built_base, liquor_lines
WITH buyers AS (SELECT DISTINCT byr_rgno FROM built_base WHERE wr_dt = '202212' AND sup_rgno = '0000000001'),
    earlier AS (SELECT byr_rgno, sum(sup_amt) AS amt FROM liquor_lines WHERE wr_dt = '202212' GROUP BY ALL),
    parts AS (SELECT byr_rgno, sup_rgno, sum(sup_amt) AS part FROM liquor_lines WHERE wr_dt = '202301' GROUP BY ALL),
    later AS (
        SELECT byr_rgno, sum(part) AS amt, list(sup_rgno ORDER BY part DESC, sup_rgno) AS sups FROM parts GROUP BY ALL
    )
SELECT byr_rgno,
    CASE WHEN list_contains(sups, '0000000001') THEN 'stayed' WHEN sups IS NOT NULL THEN 'moved'
         WHEN byr_rgno IN (SELECT byr_rgno FROM invoice_lines WHERE feed = 'dti' AND wr_dt = '202301') THEN 'raw_only'
         ELSE 'lost' END AS status,
    coalesce(earlier.amt, 0) AS prev_amt, coalesce(later.amt, 0) AS now_amt, sups[1] AS main_sup
FROM buyers LEFT JOIN earlier USING (byr_rgno) LEFT JOIN later USING (byr_rgno)
