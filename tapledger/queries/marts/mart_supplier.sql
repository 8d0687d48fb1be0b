-- uses: end_buyer_lines, company_city_variant
WITH regions AS (
    SELECT DISTINCT com_rgno AS sup_rgno, val AS wide_region
    FROM company_city_variant JOIN control_lists ON code = coalesce(addr1, '') AND code2 = coalesce(addr2, '')
    WHERE list_cd = 'wide_region' AND val IS NOT NULL
)
SELECT wr_dt, sup_rgno, item, sum(l.volume) AS volume, sum(sup_amt) AS amt, wide_region
FROM end_buyer_lines l JOIN regions USING (sup_rgno)
GROUP BY ALL
