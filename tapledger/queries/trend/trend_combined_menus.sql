-- uses: share_trend
SELECT wr_dt, m.mn_id, addr_lvl, addr1, addr2, addr3, sum(qt_own) AS qt_own, sum(amt_own) AS amt_own,
    sum(bottle_own) AS bottle_own, sum(deal_own)::BIGINT AS deal_own
FROM menus m JOIN share_trend s ON list_contains(m.sum_of, s.mn_id)
WHERE m.use_yn = 'Y' AND m.service_cd = 'trend'
GROUP BY ALL
