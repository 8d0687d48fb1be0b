-- Each row of the area mart once for every area level that it belongs to, with exact measures in millionths.
-- uses: mart_area
SELECT wr_dt, byr_rgno, item, round(volume * 1e6)::HUGEINT AS qt, amt::HUGEINT * 1000000 AS amt, lvl,
    if(lvl = 'L0', '전국', m.addr1) AS addr1,
    CASE WHEN lvl IN ('L0', 'L1') THEN '' WHEN lvl = 'L2S' THEN split_part(m.addr2, ' ', 1) ELSE m.addr2 END AS addr2,
    if(lvl IN ('L3', 'L4', 'L6'), addr3d, '') AS addr3d, if(lvl IN ('L4', 'L6'), addr3r, '') AS addr3r,
    if(lvl IN ('L5', 'L6'), post_cd, '') AS post_cd
FROM (SELECT *, unnest(['L0', 'L1', 'L2', 'L2S', 'L3', 'L4', 'L5', 'L6']) AS lvl FROM mart_area) m
WHERE NOT (lvl IN ('L2', 'L2S') AND m.addr1 = '누리특별자치시') AND (lvl <> 'L2S' OR contains(m.addr2, ' '))
