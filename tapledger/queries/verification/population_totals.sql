-- uses: population_rows
SELECT pop, wr_dt, measure, sum(x) AS total, sum(if(is_own, x, 0)) AS own, own / nullif(total, 0) AS own_share
FROM (SELECT *, unnest(['volume', 'amount']) AS measure, unnest([volume, amount]) AS x FROM population_rows)
GROUP BY pop, wr_dt, measure
