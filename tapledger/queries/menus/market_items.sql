WITH coded AS (
    SELECT item, mkt_cd IS NULL AS by_rule,
        CASE WHEN mkt_cd IS NOT NULL THEN mkt_cd
             WHEN item_id IS NULL OR NOT contains(item_id, 'BZ') THEN NULL
             WHEN group_cd = 'B' AND prod_cd = 'domestic' THEN
                 CASE WHEN vsl_type_cd = 'KEG' THEN 'B01' WHEN vsl_type_cd = 'BOTTLE' AND vsl_size = 330 THEN 'B02'
                      WHEN vsl_type_cd = 'BOTTLE' AND vsl_size = 500 THEN 'B03' ELSE 'B04' END
             WHEN group_cd = 'B' AND prod_cd = 'import' THEN
                 CASE WHEN vsl_type_cd = 'KEG' THEN 'B05' WHEN vsl_type_cd = 'BOTTLE' AND vsl_size = 330 THEN 'B06'
                      ELSE 'B07' END
             WHEN group_cd = 'S' AND sj_type_cd NOT IN ('T6', 'T7') THEN
                 CASE WHEN sj_type_cd = 'T4' OR vsl_size IS NULL THEN 'S03' WHEN vsl_size = 360 THEN 'S01'
                     ELSE 'S02' END
        END AS code
    FROM item_master WHERE use_yn = 'Y' AND list_contains(services, 'area')
)
SELECT item, code AS mkt_cd, by_rule FROM coded WHERE code IS NOT NULL
