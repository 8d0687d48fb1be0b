-- The base with all its columns, each line's tag and the step that decided it.
WITH by_area AS (
    SELECT b.*,
        CASE WHEN d.item IS NULL THEN 'untagged' WHEN m.retag IS NULL THEN 'dictionary'
             WHEN c.com_rgno IS NULL THEN 'ambiguous' ELSE 'area' END AS step,
        CASE WHEN step <> 'area' THEN d.item WHEN list_contains(m.retag.provinces, c.addr1) THEN m.retag.item_in
             ELSE m.retag.item_out END AS tag
    FROM base_lines b
        LEFT JOIN item_dictionary d ON d.clean_nm = b.clean_nm AND d.item_sz = b.item_sz
        LEFT JOIN item_master m ON m.item = d.item
        LEFT JOIN companies c ON c.com_rgno = b.byr_rgno AND c.src = 'master'
)
SELECT l.* EXCLUDE (step, tag), if(f.item IS NULL, tag, f.sup_fix.item) AS item,
    if(f.item IS NULL, step, 'override') AS status
FROM by_area l LEFT JOIN item_master f ON f.item = l.tag
    AND f.sup_fix.sup_rgno = l.sup_rgno AND f.sup_fix.clean_nm = l.clean_nm AND f.sup_fix.item_sz = l.item_sz
