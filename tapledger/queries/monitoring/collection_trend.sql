-- uses: liquor_lines
WITH found AS (
    SELECT wr_dt, count(*) AS liquor_cnt, count(DISTINCT sup_rgno) AS sup_cnt, count(DISTINCT byr_rgno) AS byr_cnt,
        sum(sup_amt) AS amt
    FROM liquor_lines WHERE wr_dt IN ('202301', '202212', '202211', '202201', '202112', '202111') GROUP BY wr_dt
), collected AS (SELECT wr_dt, count(*) AS raw_cnt FROM invoice_lines WHERE feed = 'dti' GROUP BY wr_dt)
SELECT wr_dt, raw_cnt, liquor_cnt, liquor_cnt / raw_cnt AS liquor_ratio, sup_cnt, byr_cnt, amt,
    liquor_cnt / sup_cnt AS lines_per_sup
FROM found JOIN collected USING (wr_dt)
