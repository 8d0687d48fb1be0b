-- uses: pending_lines
WITH was AS (SELECT DISTINCT list_cd, code FROM control_lists WHERE list_cd IN ('non_liquor', 'cleared_item')),
    liquor AS (SELECT code FROM control_lists WHERE list_cd = 'liquor_item'),
    additions AS (SELECT code FROM control_lists WHERE list_cd = 'non_liquor_add'),
    becomes AS (
        (FROM was EXCEPT SELECT 'non_liquor', sup_rgno FROM pending_lines WHERE item_nm IN (FROM liquor))
        UNION SELECT 'non_liquor', code FROM additions WHERE NOT EXISTS (FROM additions WHERE code IN ('', '0'))
        UNION SELECT 'cleared_item', item_nm FROM invoice_lines
            WHERE item_nm IS NOT NULL AND sup_rgno IN (FROM additions)
        UNION SELECT 'cleared_item', item_nm FROM pending_lines WHERE item_nm NOT IN (FROM liquor)
    )
SELECT list_cd, code,
    CASE WHEN was.code IS NULL THEN 'added' WHEN becomes.code IS NULL THEN 'removed' ELSE 'kept' END AS outcome
FROM was FULL JOIN becomes USING (list_cd, code)
