-- uses: company_refined_addresses
WITH sides AS (
    SELECT sup_rgno AS com_rgno, sup_nm AS name, sup_amt FROM base_lines
    UNION ALL SELECT byr_rgno, byr_nm, sup_amt FROM base_lines
), traders AS (
    SELECT com_rgno, name FROM sides GROUP BY com_rgno, name
    QUALIFY row_number() OVER (PARTITION BY com_rgno ORDER BY sum(sup_amt) DESC, name NULLS FIRST) = 1
), legacy AS (
    SELECT *, string_split(addr3d, ' ') AS p FROM companies WHERE src = 'legacy' AND addr1 IS NOT NULL
), offers AS (
    SELECT 1 AS choice, com_rgno, 'fixed' AS origin, com_nm, addr1, addr2, addr3d, addr3r, dnum, rnum, post_cd,
        bldng_cnt, addr_type, '202210' AS addr_date
    FROM companies WHERE src = 'fixed' AND use_yn = 'Y'
    UNION ALL
    SELECT 2, com_rgno, 'refined', com_nm, addr1, addr2, addr3d, addr3r, dnum, rnum, post_cd, bldng_cnt, 'NEW', '202210'
    FROM company_refined_addresses
    UNION ALL
    SELECT 3, com_rgno, 'carried', name, addr1, addr2, addr3d, addr3r, dnum, rnum, post_cd, bldng_cnt, addr_type,
        addr_date
    FROM companies JOIN traders USING (com_rgno) WHERE src = 'master' AND com_nm IS NOT NULL
    UNION ALL
    SELECT 4, com_rgno, 'legacy', name, addr1,
        if(len(p) = 2 AND p[1] <> '', coalesce(addr2 || ' ' || p[1], p[1]), addr2),
        if(len(p) = 2, p[2], p[1]), addr3r, dnum, rnum, post_cd, 0, 'OLD', '202210'
    FROM legacy JOIN traders USING (com_rgno)
    UNION ALL BY NAME
    SELECT 5 AS choice, com_rgno, 'none' AS origin FROM traders
)
SELECT * EXCLUDE (choice) FROM offers QUALIFY choice = min(choice) OVER (PARTITION BY com_rgno)
