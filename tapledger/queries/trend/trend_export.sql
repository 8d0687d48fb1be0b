-- uses: fiscal_shares
WITH numbers AS (
    SELECT *, list_transform(
        [qt_market / if(mn_type_cd = 'W', 9000, 90000), qt_som, qt_gap, amt_market / 1000000, amt_som, amt_gap,
         bottle_market, bottle_som, bottle_gap, deal_som, deal_gap],
        lambda x: (floor(x * 100 + 0.5)::BIGINT * 0.01)::VARCHAR) AS n
    FROM fiscal_shares
), texts AS (
    SELECT period, mn_id, addr_lvl, addr1, addr2, address, list_transform([
        n[1], coalesce(n[2], if(qt_own = 0, 'NaN', 'Infinity')), n[3],
        n[4], coalesce(n[5], if(amt_own = 0, 'NaN', 'Infinity')), n[6],
        n[7], coalesce(n[8], if(bottle_own = 0, 'NaN', 'Infinity')), n[9],
        deal_market::VARCHAR, n[10], n[11]], lambda x: if(deal_market < 3 OR x IS NULL, '-', x)) AS t
    FROM numbers
)
SELECT * EXCLUDE (t), t[1] AS qt_market, t[2] AS qt_som, t[3] AS qt_gap, t[4] AS amt_market, t[5] AS amt_som,
    t[6] AS amt_gap, t[7] AS bottle_market, t[8] AS bottle_som, t[9] AS bottle_gap, t[10] AS deal_market,
    t[11] AS deal_som, t[12] AS deal_gap
FROM texts
