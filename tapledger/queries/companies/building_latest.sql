WITH latest AS (
    SELECT bd_mng_no, left(bd_mng_no, 19) AS pnu, sd_nm, coalesce(sgg_nm, '') AS sgg_nm, bjd_nm,
        replace(concat_ws('-', jibn_ma_no, jibn_sb_no), '-0', '') AS jibeon, rd_nm,
        replace(concat_ws('-', bd_ma_no, bd_sb_no), '-0', '') AS road_no, lpad(zip_cd, 5, '0') AS post_cd
    FROM buildings
    QUALIFY row_number() OVER (PARTITION BY bd_mng_no ORDER BY updt_time DESC NULLS LAST, idx DESC) = 1
)
SELECT *, concat_ws(',', sd_nm, sgg_nm, bjd_nm, jibeon, rd_nm, road_no, post_cd) AS com_addr FROM latest
