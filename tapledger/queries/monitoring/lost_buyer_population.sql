-- uses: lost_buyers, built_base
WITH lost AS (
    SELECT l.wr_dt, l.sup_rgno, l.byr_nm, d.item, b.sup_amt
    FROM lost_buyers l
        JOIN built_base b ON b.byr_rgno = l.byr_rgno
            AND strptime(b.wr_dt, '%Y%m') + INTERVAL 1 MONTH = strptime(l.wr_dt, '%Y%m')
        JOIN item_dictionary d ON d.clean_nm = b.clean_nm AND d.item_sz = b.item_sz
        JOIN item_master m ON m.item = d.item
    WHERE m.use_yn = 'Y' AND list_has_any(m.services, ['area', 'trend', 'matrix'])
), entries AS (
    SELECT wr_dt, sup_rgno, 'buyer' AS kind, byr_nm AS name, sum(sup_amt) AS amt FROM lost GROUP BY ALL
    UNION ALL
    SELECT wr_dt, sup_rgno, 'item', item, sum(sup_amt) FROM lost GROUP BY ALL
), placed AS (
    SELECT *, name || ' : ' || amt::BIGINT AS entry,
        rank() OVER (PARTITION BY wr_dt, sup_rgno, kind ORDER BY amt DESC) AS place
    FROM entries
)
SELECT wr_dt, sup_rgno, coalesce(sum(amt) FILTER (kind = 'item'), 0) AS pop_amt,
    coalesce(string_agg(entry, ', ' ORDER BY amt DESC, name) FILTER (kind = 'buyer' AND place <= 5), '') AS top_buyers,
    coalesce(string_agg(entry, ', ' ORDER BY amt DESC, name) FILTER (kind = 'item' AND place <= 5), '') AS top_items
FROM (SELECT DISTINCT wr_dt, sup_rgno FROM lost_buyers) LEFT JOIN placed USING (wr_dt, sup_rgno)
GROUP BY wr_dt, sup_rgno
