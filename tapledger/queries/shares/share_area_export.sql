-- uses: share_area
SELECT wr_dt AS ym, 'ANVR0' || greatest(lvl[2], '1') AS set_cd, addr1, addr2, addr3d, addr3r, post_cd,
    count(*) AS row_cnt, count(*) FILTER (yn = 'Y') AS masked_cnt
FROM share_area GROUP BY ALL
