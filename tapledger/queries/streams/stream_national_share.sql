-- uses: share_trend
SELECT wr_dt, mn_id, qt_market, qt_own, qt_som, amt_market, amt_own, amt_som
FROM share_trend WHERE addr_lvl = 0 AND addr1 = '전국'
