-- uses: mart_trend, menu_item_matches
WITH facts AS (
    SELECT wr_dt, mn_id, role_cd, byr_rgno, volume, sup_amt, item_qt, greatest(depth - 1, 0) AS addr_lvl,
        if(depth < 1, '전국', addr1) AS addr1, if(depth < 2, '전체', addr2) AS addr2, if(depth < 3, '전체', addr3) AS addr3
    FROM (SELECT *, unnest([0, 1, 2, 3]) AS depth FROM mart_trend)
        JOIN menu_item_matches USING (item) JOIN menus USING (mn_id)
    WHERE service_cd = 'trend'
), sums AS (
    SELECT wr_dt, mn_id, addr_lvl, addr1, addr2, addr3, role_cd,
        [sum(volume), sum(sup_amt), sum(item_qt), count(DISTINCT byr_rgno)] AS figures
    FROM facts GROUP BY ALL
), paired AS (
    SELECT d.* EXCLUDE (role_cd, figures), d.figures AS market, coalesce(n.figures, [0, 0, 0, 0]) AS own
    FROM (FROM sums WHERE role_cd = 'deno') d LEFT JOIN (FROM sums WHERE role_cd = 'nume') n
        USING (wr_dt, mn_id, addr_lvl, addr1, addr2, addr3)
), shares AS (
    SELECT *, list_transform([1, 2, 3, 4], lambda i: own[i] / nullif(market[i], 0) * 100) AS som FROM paired
), earlier AS (
    SELECT strftime(strptime(wr_dt, '%Y%m') + INTERVAL 1 MONTH, '%Y%m') AS wr_dt, mn_id, addr_lvl, addr1, addr2, addr3,
        market AS old_market, som AS old_som
    FROM shares
), gaps AS (
    SELECT *, list_transform([1, 2, 3, 4], lambda i: CASE WHEN som[i] BETWEEN 0 AND 100 AND old_som[i] BETWEEN 0 AND 100
        AND market[i] > 0 AND old_market[i] > 0 THEN som[i] - old_som[i] END) AS gap
    FROM shares LEFT JOIN earlier USING (wr_dt, mn_id, addr_lvl, addr1, addr2, addr3)
)
SELECT wr_dt, mn_id, addr_lvl, addr1, addr2, addr3,
    market[1] AS qt_market, own[1] AS qt_own, som[1] AS qt_som, gap[1] AS qt_gap,
    market[2] AS amt_market, own[2] AS amt_own, som[2] AS amt_som, gap[2] AS amt_gap,
    market[3] AS bottle_market, own[3] AS bottle_own, som[3] AS bottle_som, gap[3] AS bottle_gap,
    market[4]::BIGINT AS deal_market, own[4]::BIGINT AS deal_own, som[4] AS deal_som, gap[4] AS deal_gap
FROM gaps
