-- uses: rule_outcomes
WITH conditions AS (
    SELECT fltr_id, item, if(cnd_opr = 'in', bool_or(met), bool_and(met)) AS holds
    FROM rule_outcomes GROUP BY fltr_id, item, item_col_cd, cnd_opr
), selected AS (SELECT fltr_id, item FROM conditions GROUP BY ALL HAVING bool_and(holds)), roles AS (
    SELECT mn_id, service_cd, mn_type_cd, unnest(['deno', 'nume']) AS role_cd, unnest([fltr_id1, fltr_id2]) AS fltr_id
    FROM menus WHERE use_yn = 'Y'
)
SELECT mn_id, role_cd, item
FROM roles JOIN selected USING (fltr_id) JOIN item_master USING (item)
WHERE use_yn = 'Y' AND list_contains(services, service_cd) AND group_cd = mn_type_cd
