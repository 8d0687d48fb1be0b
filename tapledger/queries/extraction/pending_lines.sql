-- Notation lines of excluded suppliers whose text nobody has cleared.
-- uses: screened_lines
SELECT * FROM screened_lines
WHERE valid AND notation
    AND sup_rgno IN (SELECT code FROM control_lists WHERE list_cd = 'non_liquor')
    AND item_nm NOT IN (SELECT code FROM control_lists WHERE list_cd = 'cleared_item')
