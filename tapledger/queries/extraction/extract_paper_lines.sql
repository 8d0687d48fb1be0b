-- uses: screened_lines
SELECT iss_id, item_no, wr_dt, sup_rgno, byr_rgno, item_nm, item_sz, item_qt, sup_amt
FROM screened_lines
WHERE feed = 'inv' AND valid AND notation
    AND sup_rgno NOT IN (SELECT code FROM control_lists WHERE list_cd = 'non_liquor')
