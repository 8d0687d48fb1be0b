-- uses: mart_matrix
SELECT wr_dt, addr1, addr2, mkt_ctgy_nm, iss_id, item_no, byr_rgno, item, volume, sup_amt,
    sum(sup_amt) OVER (PARTITION BY wr_dt, addr1, addr2) AS market_amt,
    sum(sup_amt) OVER (PARTITION BY wr_dt, addr1, addr2, mkt_ctgy_nm) AS cate_amt, sup_amt < 0 AS is_return
FROM mart_matrix
QUALIFY market_amt <= 0 OR cate_amt <= 0
