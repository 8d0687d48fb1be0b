SELECT wr_dt, iss_id, item_no, sup_rgno, byr_rgno, item, brnd_nm, coalesce(mkt_ctgy_nm, '') AS mkt_ctgy_nm,
    coalesce(tier_nm, '') AS tier_nm, addr1, coalesce(addr2, '') AS addr2,
    item_qt, item_qt * coalesce(vsl_size, 0) AS volume, sup_amt
FROM tagged_lines JOIN item_master m USING (item) JOIN companies ON com_rgno = byr_rgno AND src = 'master'
WHERE m.use_yn = 'Y' AND list_contains(services, 'matrix') AND NOT contains(item_nm, ';;05;') AND addr1 IS NOT NULL
    AND byr_rgno NOT IN (SELECT code FROM control_lists WHERE list_cd = 'chain')
