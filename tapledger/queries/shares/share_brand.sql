-- uses: area_rows
WITH facts AS (
    SELECT r.*, if(group_cd = 'S', 'soju', 'beer') AS report, coalesce(vsl_type_cd, '') AS vsl_type_cd,
        coalesce(vsl_size, 0) AS vsl_size, coalesce(mfg_nm, '') AS mfg_nm, coalesce(brnd_nm, '') AS brnd_nm
    FROM area_rows r JOIN item_master USING (item) JOIN companies c ON c.com_rgno = r.byr_rgno AND c.src = 'master'
    WHERE list_contains(services, 'brand') AND lvl <> 'L2S'
        AND (group_cd = 'S' AND c.addr1 = '라온광역시' AND lvl <> 'L0'
            OR group_cd = 'B' AND c.addr1 IN ('가온특별시', '나래도', '다솜광역시'))
), markets AS (
    SELECT wr_dt, report, lvl, addr1, addr2, addr3d, addr3r, post_cd, vsl_type_cd, vsl_size,
        [sum(qt), sum(amt), count(DISTINCT byr_rgno)] AS market
    FROM facts GROUP BY ALL
), brands AS (
    SELECT wr_dt, report, lvl, addr1, addr2, addr3d, addr3r, post_cd, vsl_type_cd, vsl_size, mfg_nm, brnd_nm,
        [sum(qt), sum(amt), count(DISTINCT byr_rgno)] AS own
    FROM facts GROUP BY ALL
), cells AS (FROM brands NATURAL JOIN markets)
FROM ({{published_figures}})
