-- uses: on_premise_rows
SELECT iss_id, item_no, wr_dt, sup_rgno, byr_rgno, item_nm, sup_amt, channel_class FROM on_premise_rows
