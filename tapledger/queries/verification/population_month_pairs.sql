-- For each population and month that follows a month with rows: the rows of both months.
-- uses: population_rows
WITH both_months AS (
    SELECT *, true AS is_now FROM population_rows
    UNION ALL
    SELECT * REPLACE (strftime(strptime(wr_dt, '%Y%m') + INTERVAL 1 MONTH, '%Y%m') AS wr_dt), false FROM population_rows
)
SELECT * FROM both_months QUALIFY count(DISTINCT is_now) OVER (PARTITION BY pop, wr_dt) = 2
