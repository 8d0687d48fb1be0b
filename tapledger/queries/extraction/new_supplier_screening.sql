-- uses: screened_lines, liquor_lines
SELECT wr_dt, sup_rgno, array_to_string(list_sort(list(DISTINCT item_nm))[:3], ', ') AS item_texts
FROM screened_lines s
WHERE feed = 'dti' AND valid AND notation
    AND sup_rgno NOT IN (SELECT code FROM control_lists WHERE list_cd = 'non_liquor')
    AND wr_dt IN (SELECT next_month FROM liquor_lines)
    AND NOT EXISTS (SELECT 1 FROM liquor_lines l WHERE l.next_month = s.wr_dt AND l.sup_rgno = s.sup_rgno)
GROUP BY wr_dt, sup_rgno
