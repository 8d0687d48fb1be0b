-- uses: trend_export
WITH members AS (
    SELECT *, CASE WHEN period >= 'F23P01' THEN '"' || period || '":{"MARKET":"%s","SOM":"%s","GAP":"%s"}' END AS form
    FROM trend_export WHERE period <= 'F23P03'
)
SELECT mn_id, addr_lvl, addr1, addr2, address, 'F23' AS fiscal_year,
    concat('{', string_agg(printf(form, qt_market, qt_som, qt_gap), ',' ORDER BY period), '}') AS data_qt,
    concat('{', string_agg(printf(form, amt_market, amt_som, amt_gap), ',' ORDER BY period), '}') AS data_amt,
    concat('{', string_agg(printf(form, deal_market, deal_som, deal_gap), ',' ORDER BY period), '}') AS data_dealer
FROM members GROUP BY mn_id, addr_lvl, addr1, addr2, address
