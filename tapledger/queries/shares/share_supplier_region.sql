-- uses: end_buyer_lines, company_city_variant, menu_item_matches
WITH regions AS (
    SELECT DISTINCT com_rgno AS sup_rgno, val AS wide_region
    FROM company_city_variant JOIN control_lists ON code = coalesce(addr1, '') AND code2 = coalesce(addr2, '')
    WHERE list_cd = 'wide_region' AND val IS NOT NULL
), sums AS (
    SELECT wr_dt, mn_id, wide_region, role_cd, sum(volume) AS qt, sum(sup_amt) AS amt,
        count(DISTINCT sup_rgno)::DOUBLE AS com
    FROM end_buyer_lines JOIN regions USING (sup_rgno) JOIN menu_item_matches USING (item) JOIN menus USING (mn_id)
    WHERE service_cd = 'area' AND sup_yn = 'Y'
    GROUP BY ALL
), figures AS (
    SELECT wr_dt, mn_id, wide_region, d.com < 3 AS masked, list_transform(
        [d.qt / 1000 * 100, n.qt / nullif(d.qt, 0) * 10000, d.amt / 100000 * 100, n.amt / nullif(d.amt, 0) * 10000,
         d.com * 100, n.com / d.com * 10000],
        lambda x: (floor(if(d.com < 3 OR x IS NULL, 0, x) + 0.5)::BIGINT * 0.01)::DECIMAL(18, 2)) AS f
    FROM (FROM sums WHERE role_cd = 'deno') d LEFT JOIN (FROM sums WHERE role_cd = 'nume') n
        USING (wr_dt, mn_id, wide_region)
)
SELECT wr_dt, mn_id, wide_region, f[1] AS qt_market, f[2] AS qt_ms, f[3] AS amt_market, f[4] AS amt_ms,
    f[5] AS com_market, f[6] AS com_ms, CASE WHEN masked THEN 'Y' END AS yn
FROM figures
