WITH conditions AS (
    SELECT fltr_id, item_col_cd, cnd_opr, cnd_opr IN ('in', 'not in') AS is_list,
        item_col_cd NOT IN ('vsl_size', 'item', 'item_id', 'group_cd', 'vsl_type_cd', 'prod_cd', 'sj_type_cd', 'mfg_nm',
            'dist_nm', 'brnd_nm', 'mkt_ctgy_nm', 'tier_nm', 'mkt_cd', 'use_yn') AS bad_column,
        cnd_opr NOT IN ('in', 'not in', '=', '<>', '<', '<=', '>', '>=') AS bad_operator,
        bool_or(cnd_val IS NULL OR item_col_cd = 'vsl_size' AND NOT regexp_full_match(cnd_val, '[0-9]{1,9}'))
            OR NOT is_list AND count(*) > 1 AS bad_value,
        string_agg('"' || replace(replace(cnd_val, '\', '\\'), '"', '\"') || '"', ', ' ORDER BY cnd_val) AS operand
    FROM (SELECT DISTINCT fltr_id, item_col_cd, cnd_opr, cnd_val FROM filter_rules)
    GROUP BY fltr_id, item_col_cd, cnd_opr
)
SELECT fltr_id,
    CASE WHEN bool_or(bad_column) THEN 'column' WHEN bool_or(bad_operator) THEN 'operator'
         WHEN bool_or(bad_value) THEN 'value' END AS problem,
    CASE WHEN problem IS NULL THEN string_agg(
        item_col_cd || ' ' || cnd_opr || ' ' || if(is_list, '(' || operand || ')', operand),
        ' AND ' ORDER BY item_col_cd, cnd_opr) END AS predicate
FROM conditions GROUP BY fltr_id
