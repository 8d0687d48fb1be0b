-- uses: tagged_base
SELECT iss_id, item_no, wr_dt, sup_rgno, byr_rgno, clean_nm, item_sz, sup_amt, item, status FROM tagged_base
