WITH master AS (FROM companies WHERE src = 'master'), counts AS (
    SELECT 'new_current' AS kind, count(*) FILTER (addr_date = '202209') AS cnt, count(*) AS whole
    FROM master WHERE addr_type = 'NEW'
    UNION ALL SELECT 'new_earlier', count(*) FILTER (addr_date <> '202209'), count(*) FROM master
        WHERE addr_type = 'NEW'
    UNION ALL SELECT 'old_current', count(*) FILTER (addr_date = '202209'), count(*) FROM master WHERE addr_type = 'OLD'
    UNION ALL SELECT 'old_earlier', count(*) FILTER (addr_date <> '202209'), count(*) FROM master
        WHERE addr_type = 'OLD'
    UNION ALL SELECT 'bf1m', count(*) FILTER (addr_type = 'BF1M'), count(*) FROM master
    UNION ALL SELECT 'fix', count(*) FILTER (addr_type = 'FIX'), count(*) FROM master
    UNION ALL SELECT 'refined', count(addr_type), count(*) FROM master
    UNION ALL SELECT 'unrefined', count(*) - count(addr_type), count(*) FROM master
    UNION ALL SELECT 'total', count(*), count(*) FROM master
)
SELECT kind, cnt, ((2000 * cnt + whole) // nullif(2 * whole, 0) * 0.1)::DECIMAL(5, 1) || '%' AS pct FROM counts
