-- uses: fiscal_shares
SELECT period, mn_id, addr_lvl, addr1, addr2, addr3, if(wr_dt = '202209', 'current', 'history') AS kind, mn_type_cd,
    qt_market, qt_som, amt_market, amt_som, deal_market
FROM fiscal_shares WHERE wr_dt BETWEEN '202207' AND '202209'
UNION ALL BY NAME
SELECT '' AS period, 'skeleton' AS kind, * FROM (
    SELECT mn_id, addr_lvl, addr1, addr2, addr3, mn_type_cd FROM fiscal_shares WHERE wr_dt < '202207'
    EXCEPT
    SELECT mn_id, addr_lvl, addr1, addr2, addr3, mn_type_cd FROM fiscal_shares WHERE wr_dt IN ('202207', '202208'))
