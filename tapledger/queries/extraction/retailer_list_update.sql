-- uses: liquor_lines, vendor_list_update, on_premise_rows
WITH RECURSIVE months AS (
    SELECT wr_dt, row_number() OVER (ORDER BY wr_dt) AS n FROM liquor_lines GROUP BY wr_dt
), listed(n, rgno) AS (
    (SELECT 0::BIGINT, code FROM control_lists WHERE list_cd = 'retail'
     UNION SELECT n, byr_rgno FROM on_premise_rows JOIN months USING (wr_dt))
    UNION
    SELECT m.n, l.rgno FROM listed l JOIN months m ON m.n = l.n + 1
    WHERE NOT EXISTS (
        SELECT 1 FROM vendor_list_update v WHERE v.rgno = l.rgno AND (v.since_ym IS NULL OR v.since_ym <= m.wr_dt))
), sides AS (
    SELECT n, rgno, 'now' AS side FROM listed UNION ALL SELECT n + 1, rgno, 'before' FROM listed
)
SELECT wr_dt, rgno, CASE WHEN count(*) = 2 THEN 'kept' WHEN min(side) = 'now' THEN 'added' ELSE 'removed' END AS outcome
FROM sides JOIN months USING (n)
GROUP BY wr_dt, rgno
