SELECT clean_nm, item_sz, coalesce(first(k.val ORDER BY k.seq NULLS LAST, k.val), '') AS category
FROM (SELECT clean_nm, item_sz FROM base_lines EXCEPT SELECT clean_nm, item_sz FROM item_dictionary WHERE saw <> '안봄')
    LEFT JOIN (FROM control_lists WHERE list_cd = 'keyword' AND code <> '' AND val IS NOT NULL) k
    ON contains(clean_nm, k.code)
GROUP BY clean_nm, item_sz
