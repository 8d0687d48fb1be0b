-- uses: missing_supplier_report, missing_supplier_items, lost_buyers, lost_buyer_population
WITH shown AS (
    SELECT *, rtrim(translate(item_nm, ':,', ';;'), ';') AS t,
        if(contains(t, ';'), substr(t, strpos(t, ';') + 1), '') AS text
    FROM missing_supplier_items
), item_lists AS (
    SELECT wr_dt, sup_rgno,
        string_agg(text, ', ' ORDER BY place, item_nm) FILTER (period = 'prev') AS earlier,
        string_agg(text, ', ' ORDER BY place, item_nm) FILTER (period = 'now') AS later
    FROM shown GROUP BY ALL
), name_lists AS (
    SELECT wr_dt, sup_rgno, string_agg(byr_nm, ', ' ORDER BY place, byr_nm) AS gone
    FROM lost_buyers WHERE place <= 5 GROUP BY ALL
)
SELECT r.*, coalesce(earlier, '') AS prev_items, coalesce(later, '') AS now_items, coalesce(gone, '') AS lost_names,
    coalesce(p.pop_amt, 0) AS pop_amt, coalesce(p.top_buyers, '') AS top_buyers, coalesce(p.top_items, '') AS top_items
FROM missing_supplier_report r
    LEFT JOIN item_lists USING (wr_dt, sup_rgno)
    LEFT JOIN name_lists USING (wr_dt, sup_rgno)
    LEFT JOIN lost_buyer_population p USING (wr_dt, sup_rgno)
