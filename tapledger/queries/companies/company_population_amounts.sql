WITH weighed AS (
    SELECT b.*, CASE m.group_cd WHEN 'B' THEN 1 WHEN 'S' THEN 2 ELSE 3 END AS pop_order
    FROM base_lines b
        LEFT JOIN item_dictionary d ON d.clean_nm = b.clean_nm AND d.item_sz = b.item_sz AND d.saw <> '안봄'
        LEFT JOIN item_master m ON m.item = d.item AND m.use_yn = 'Y' AND list_contains(m.services, 'area')
)
SELECT 'sup' AS side, sup_rgno AS com_rgno, sup_nm AS com_nm, sup_addr AS com_addr, pop_order, sum(sup_amt) AS amt
FROM weighed GROUP BY ALL
UNION ALL
SELECT 'byr', byr_rgno, byr_nm, byr_addr, pop_order, sum(sup_amt) FROM weighed GROUP BY ALL
