WITH described AS (SELECT fltr_id, min(fltr_desc) AS description FROM filter_rules GROUP BY fltr_id)
SELECT mn_id, service_cd, mn_nm, crtn_ym, fltr_id1, d.description AS deno_desc, fltr_id2, n.description AS nume_desc
FROM menus JOIN described d ON d.fltr_id = fltr_id1 JOIN described n ON n.fltr_id = fltr_id2
WHERE use_yn = 'Y' AND (service_cd IS DISTINCT FROM 'area' OR crtn_ym <= '202209')
