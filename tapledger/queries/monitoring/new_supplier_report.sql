-- uses: liquor_lines, vendor_list_update
WITH fresh AS (
    SELECT * FROM liquor_lines n
    WHERE wr_dt IN (SELECT next_month FROM liquor_lines)
        AND NOT EXISTS (SELECT 1 FROM liquor_lines l WHERE l.next_month = n.wr_dt AND l.sup_rgno = n.sup_rgno)
), labelled AS (
    SELECT wr_dt, sup_rgno, max([coalesce(sup_nm, ''), coalesce(sup_addr, '')]) AS label, sum(sup_amt) AS amt
    FROM fresh GROUP BY ALL
), texts AS (
    SELECT wr_dt, sup_rgno, item_nm, sum(sup_amt) AS amt, rtrim(translate(item_nm, ':,', ';;'), ';') AS t
    FROM fresh GROUP BY wr_dt, sup_rgno, item_nm
    QUALIFY rank() OVER (PARTITION BY wr_dt, sup_rgno ORDER BY amt DESC) <= 3
), tops AS (
    SELECT wr_dt, sup_rgno,
        string_agg(if(contains(t, ';'), substr(t, strpos(t, ';') + 1), ''), ', '
            ORDER BY amt DESC, item_nm) AS top_items
    FROM texts GROUP BY ALL
)
SELECT wr_dt, sup_rgno, label[1] AS sup_nm, label[2] AS sup_addr, amt, if(since_ym = wr_dt, 'Y', 'N') AS first_time,
    top_items
FROM labelled JOIN tops USING (wr_dt, sup_rgno) JOIN vendor_list_update ON rgno = sup_rgno
