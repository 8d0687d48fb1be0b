-- uses: population_totals
SELECT n.pop, n.wr_dt, n.measure, p.total AS prev_total, n.total, p.own AS prev_own, n.own,
    (n.total - p.total) / nullif(p.total, 0) AS total_change, (n.own - p.own) / nullif(p.own, 0) AS own_change,
    n.own_share - p.own_share AS share_diff
FROM population_totals n JOIN population_totals p ON p.pop = n.pop AND p.measure = n.measure
    AND strptime(p.wr_dt, '%Y%m') + INTERVAL 1 MONTH = strptime(n.wr_dt, '%Y%m')
