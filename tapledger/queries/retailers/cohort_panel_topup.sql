-- uses: bottle_buyers
WITH sorted AS (
    SELECT *, CASE WHEN byr_rgno IN (SELECT code FROM control_lists WHERE list_cd = 'panel') THEN 'panel'
                   WHEN own IS NULL THEN 'topup' END AS origin
    FROM bottle_buyers
)
SELECT wr_dt, byr_rgno, origin, volume
FROM sorted WHERE origin IS NOT NULL
QUALIFY origin = 'panel' OR rank() OVER (PARTITION BY wr_dt, origin ORDER BY volume DESC) - 1
    < 40000 - count(*) FILTER (origin = 'panel') OVER (PARTITION BY wr_dt)
