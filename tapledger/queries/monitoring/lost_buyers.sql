-- uses: orphaned_trade
SELECT wr_dt, sup_rgno, byr_rgno, coalesce(min(byr_nm), '') AS byr_nm, sum(sup_amt) AS prev_amt,
    (rank() OVER (PARTITION BY wr_dt, sup_rgno ORDER BY prev_amt DESC))::INT AS place
FROM orphaned_trade
GROUP BY wr_dt, sup_rgno, byr_rgno
HAVING bool_and(period = 'prev')
