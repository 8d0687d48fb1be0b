-- uses: rule_outcomes, menu_item_matches, filter_predicates
WITH roles AS (
    SELECT mn_id, service_cd, mn_type_cd, unnest(['deno', 'nume']) AS role_cd, unnest([fltr_id1, fltr_id2]) AS fltr_id
    FROM menus WHERE use_yn = 'Y' AND service_cd IS NOT NULL AND mn_type_cd IS NOT NULL
)
SELECT service_cd, mn_type_cd, fltr_id, 'filter' AS finding, '' AS item_col_cd, '' AS cnd_opr, '' AS cnd_val
FROM roles ANTI JOIN menu_item_matches USING (mn_id, role_cd) WHERE fltr_id IS NOT NULL
UNION (
    SELECT service_cd, mn_type_cd, fltr_id, 'rule', item_col_cd, cnd_opr, cnd_val
    FROM roles JOIN filter_rules USING (fltr_id) JOIN filter_predicates USING (fltr_id) WHERE problem IS NULL
    EXCEPT
    SELECT service_cd, mn_type_cd, fltr_id, 'rule', item_col_cd, cnd_opr, cnd_val
    FROM roles JOIN rule_outcomes USING (fltr_id) JOIN item_master USING (item)
    WHERE met AND use_yn = 'Y' AND list_contains(services, service_cd) AND group_cd = mn_type_cd
)
