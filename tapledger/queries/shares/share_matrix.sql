-- uses: mart_matrix
WITH combinations AS (
    SELECT 'Total' AS brand, 'Total' AS category, 'Total' AS tier
    UNION
    SELECT brnd_nm, c.category, t.tier
    FROM item_master, unnest([coalesce(mkt_ctgy_nm, ''), 'Total']) c(category),
        unnest([coalesce(tier_nm, ''), 'Total']) t(tier)
    WHERE use_yn = 'Y' AND list_contains(services, 'matrix') AND brnd_nm IS NOT NULL
), facts AS (
    SELECT *, unnest(['Quantity', 'Amount']) AS division, unnest([volume, sup_amt]) AS x FROM mart_matrix
), sums AS (
    SELECT wr_dt, addr1, addr2, division, brand, category, tier, sum(x) AS market_vol,
        sum(x) FILTER (category IN ('Total', mkt_ctgy_nm)) AS cate_vol,
        coalesce(sum(x) FILTER (brnd_nm IS NOT NULL AND brand IN ('Total', brnd_nm)
            AND category IN ('Total', mkt_ctgy_nm) AND tier IN ('Total', tier_nm)), 0) AS brand_val
    FROM facts, combinations
    GROUP BY ALL
), branches AS (
    SELECT DISTINCT code AS addr1, code2 AS addr2, val AS branch FROM control_lists WHERE list_cd = 'branch'
)
SELECT wr_dt, addr1, addr2, division, brand, category, tier, branch, market_vol, cate_vol, brand_val,
    if(market_vol = 0, 0, 100 * brand_val / market_vol) AS market_ms,
    if(cate_vol = 0, 0, 100 * brand_val / cate_vol) AS cate_ms
FROM sums LEFT JOIN branches USING (addr1, addr2)
WHERE cate_vol IS NOT NULL
