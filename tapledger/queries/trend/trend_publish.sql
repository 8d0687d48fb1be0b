-- uses: fiscal_shares
WITH periods AS (SELECT unnest(['F22P12', 'F23P01', 'F23P02', 'F23P03']) AS period), counts AS (
    SELECT 'web' AS target, left(p.period, 3) AS period, count(DISTINCT (mn_id, addr_lvl, addr1, addr2, address)) AS cnt
    FROM periods p JOIN fiscal_shares s ON s.period <= p.period WHERE p.period IN ('F22P12', 'F23P03') GROUP BY p.period
    UNION ALL SELECT 'export', period, count(*) FROM periods JOIN fiscal_shares USING (period) GROUP BY period
    UNION ALL SELECT 'marker', period, 1 FROM periods
)
SELECT target, period, cnt AS source_cnt, cnt AS target_cnt FROM counts
