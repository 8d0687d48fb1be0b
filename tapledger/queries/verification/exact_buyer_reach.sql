-- The true numbers that the reach sketches estimate.
SELECT brnd_nm, a.area AS addr1, p.period, count(DISTINCT byr_rgno) AS buyer_cnt
FROM tagged_lines JOIN item_master m USING (item) JOIN companies c ON com_rgno = byr_rgno AND src = 'master',
    unnest([c.addr1, '전국']) a(area),
    unnest([wr_dt, strftime(strptime(wr_dt, '%Y%m') + INTERVAL 6 MONTH, 'F%y')]) p(period)
WHERE m.use_yn = 'Y' AND brnd_nm IS NOT NULL AND c.addr1 IS NOT NULL
GROUP BY ALL
