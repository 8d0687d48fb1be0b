-- On-premise lines of area products whose buyers do not sell the goods on.
WITH stated AS (
    SELECT * FROM tagged_lines
    WHERE regexp_matches(replace(replace(item_nm, ':', ';'), ' ', ''),
        ';0?3;[0-9]{0,2};|;;[0-9]{0,2};[^\n\r\x{85}\x{2028}\x{2029}]*유흥|;0?3;[0-9]{1,2}[가-힣a-zA-Z]')
), supplied_by_plants AS (
    SELECT wr_dt, byr_rgno FROM stated WHERE sup_rgno IN (SELECT code FROM control_lists WHERE list_cd = 'plant')
)
SELECT wr_dt, sup_rgno, byr_rgno, item, item_qt, item_qt * coalesce(vsl_size, 0) AS volume, sup_amt
FROM stated JOIN item_master USING (item) ANTI JOIN supplied_by_plants USING (wr_dt, byr_rgno)
WHERE use_yn = 'Y' AND list_contains(services, 'area')
    AND byr_rgno NOT IN (SELECT code FROM control_lists WHERE list_cd IN ('plant', 'first_trade'))
