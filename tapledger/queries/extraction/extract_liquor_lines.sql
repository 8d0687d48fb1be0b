-- uses: liquor_lines
SELECT iss_id, item_no, wr_dt, sup_rgno, byr_rgno, item_nm, item_sz, item_qt, sup_amt FROM liquor_lines
