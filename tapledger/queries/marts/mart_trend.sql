-- uses: company_city_variant
SELECT wr_dt, iss_id, item_no, sup_rgno, byr_rgno, item, group_cd, addr1,
    if(addr1 = '누리특별자치시', '전체', coalesce(addr2, '')) AS addr2, coalesce(addr3, '') AS addr3,
    item_qt, item_qt * coalesce(vsl_size, 0) AS volume, sup_amt
FROM tagged_lines JOIN item_master USING (item) JOIN company_city_variant ON com_rgno = byr_rgno
WHERE use_yn = 'Y' AND list_contains(services, 'trend') AND addr1 IS NOT NULL
    AND byr_rgno NOT IN (SELECT code FROM control_lists WHERE list_cd = 'wholesale')
