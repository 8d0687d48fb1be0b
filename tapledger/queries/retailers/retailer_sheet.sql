-- uses: cohort_purchases
SELECT wr_dt, byr_rgno, replace(com_nm, '=', '') AS retailer_name,
    concat_ws(' ', addr1, addr2, addr3d, dnum, addr3r, rnum, post_cd) AS address, addr1, addr2, addr3d, post_cd,
    bldng_cnt,
    (sign(all_cases) * ((abs(all_cases)::HUGEINT + 540000) // 1080000)::BIGINT * 0.01)::DECIMAL(18, 2) AS qt_territory,
    all_spent::DECIMAL(18, 2) AS amt_territory
FROM (SELECT DISTINCT wr_dt, byr_rgno, all_cases, all_spent FROM cohort_purchases)
    JOIN companies ON com_rgno = byr_rgno AND src = 'master'
