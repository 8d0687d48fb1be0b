-- uses: population_month_pairs
WITH marked AS (
    SELECT *, count(DISTINCT is_now) OVER (PARTITION BY pop, wr_dt, sup_rgno) = 2 AS common_supplier,
        if(count(DISTINCT is_now) OVER (PARTITION BY pop, wr_dt, byr_rgno) = 2, volume, 0) AS common
    FROM population_month_pairs
)
SELECT pop, wr_dt, count(DISTINCT sup_rgno) FILTER (common_supplier)
    / count(DISTINCT sup_rgno) FILTER (is_now) AS sup_ratio,
    sum(if(is_now, common, 0)) / nullif(sum(if(is_now, volume, 0)), 0) AS common_share,
    sum(if(is_now, common, 0)) / nullif(sum(if(NOT is_now, common, 0)), 0) AS volume_ratio,
    sum(if(is_now AND is_own, common, 0)) / nullif(sum(if(NOT is_now AND is_own, common, 0)), 0) AS own_ratio,
    sum(if(is_now AND NOT is_own, common, 0)) / nullif(sum(if(NOT is_now AND NOT is_own, common, 0)), 0) AS other_ratio
FROM marked GROUP BY pop, wr_dt
