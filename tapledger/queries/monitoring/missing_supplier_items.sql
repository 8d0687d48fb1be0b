-- uses: orphaned_trade
SELECT wr_dt, sup_rgno, period, item_nm, sum(sup_amt) AS amt,
    (rank() OVER (PARTITION BY wr_dt, sup_rgno, period ORDER BY amt DESC))::INT AS place
FROM orphaned_trade
GROUP BY wr_dt, sup_rgno, period, item_nm
QUALIFY place <= 3
