-- uses: population_month_pairs
WITH volumes AS (
    SELECT pop, wr_dt, coalesce(maker, '') AS maker, sum(if(is_now, 0, volume)) AS earlier,
        sum(if(is_now, volume, 0)) AS later
    FROM population_month_pairs GROUP BY ALL
)
SELECT pop, wr_dt, maker, coalesce(earlier / nullif(sum(earlier) OVER whole, 0), 0) AS prev_share,
    coalesce(later / nullif(sum(later) OVER whole, 0), 0) AS now_share, now_share - prev_share AS drift
FROM volumes WINDOW whole AS (PARTITION BY pop, wr_dt)
