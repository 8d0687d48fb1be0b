-- uses: missing_supplier_lines, orphaned_trade
WITH raw AS (SELECT wr_dt, sup_rgno, byr_rgno FROM invoice_lines WHERE feed = 'dti'), suppliers AS (
    SELECT wr_dt, sup_rgno, min(sup_nm) AS sup_nm, sum(sup_amt) AS prev_amt, count(DISTINCT byr_rgno) AS byr_cnt,
        count(DISTINCT byr_rgno) FILTER (buys) AS byr_raw_cnt
    FROM missing_supplier_lines
        LEFT JOIN (SELECT DISTINCT wr_dt, byr_rgno, true AS buys FROM raw) USING (wr_dt, byr_rgno)
    GROUP BY wr_dt, sup_rgno
), trade AS (
    SELECT wr_dt, sup_rgno, sum(sup_amt) FILTER (period = 'prev') AS earlier,
        sum(sup_amt) FILTER (period = 'now') AS later,
        count(DISTINCT byr_rgno) FILTER (period = 'now') AS active
    FROM orphaned_trade GROUP BY ALL
)
SELECT wr_dt, sup_rgno, sup_nm,
    if(EXISTS (FROM raw r WHERE r.wr_dt = s.wr_dt AND r.sup_rgno = s.sup_rgno), 'Y', 'N') AS in_raw,
    prev_amt, byr_cnt, coalesce(earlier, 0) AS byr_prev_amt, coalesce(later, 0) AS byr_now_amt,
    coalesce(active, 0) AS byr_now_cnt, byr_raw_cnt,
    byr_now_amt / nullif(byr_prev_amt, 0) AS amt_ratio, byr_now_cnt / nullif(byr_cnt, 0) AS cnt_ratio
FROM suppliers s LEFT JOIN trade USING (wr_dt, sup_rgno)
