SELECT wr_dt, byr_rgno,
    (row_number() OVER (PARTITION BY wr_dt, byr_rgno
        ORDER BY iss_dt NULLS FIRST, iss_id, item_no, item, trunc(item_qt), item_up, sup_amt,
        tax_amt NULLS FIRST))::INT AS seq,
    iss_dt, item, item_id, vsl_size, '2' AS use_cd,
    if(group_cd = 'W' AND prod_cd IS DISTINCT FROM 'import', 'L', 'N') AS kind,
    trunc(item_qt)::BIGINT AS cnt, item_up, sup_amt, tax_amt
FROM tagged_lines JOIN item_master USING (item)
WHERE use_yn = 'Y' AND list_contains(services, 'trend') AND dist_nm = 'Quorrin'
    AND (group_cd = 'B' OR group_cd = 'W' AND item_id IS NOT NULL)
