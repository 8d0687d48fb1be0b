-- Whether each product meets each single value of each sound filter.
-- uses: filter_predicates
WITH attributes AS (
    SELECT product AS item, attribute AS item_col_cd, held
    FROM (SELECT item AS product, COLUMNS(*)::VARCHAR FROM item_master)
        UNPIVOT INCLUDE NULLS (held FOR attribute IN (COLUMNS(* EXCLUDE (product))))
), compared AS (
    SELECT DISTINCT fltr_id, item_col_cd, cnd_opr, cnd_val, item,
        if(item_col_cd = 'vsl_size', sign(try_cast(held AS BIGINT) - try_cast(cnd_val AS BIGINT)),
            (held > cnd_val)::INT - (held < cnd_val)::INT) AS side
    FROM filter_rules JOIN filter_predicates USING (fltr_id) JOIN attributes USING (item_col_cd)
    WHERE problem IS NULL
)
SELECT * EXCLUDE (side),
    side IS NOT NULL AND CASE cnd_opr
        WHEN 'in' THEN side = 0 WHEN '=' THEN side = 0 WHEN 'not in' THEN side <> 0 WHEN '<>' THEN side <> 0
        WHEN '<' THEN side < 0 WHEN '<=' THEN side <= 0 WHEN '>' THEN side > 0 WHEN '>=' THEN side >= 0 END AS met
FROM compared
