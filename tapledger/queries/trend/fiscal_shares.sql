-- The trend shares with their fiscal period, their displayed address and their menu's product group.
-- uses: share_trend
SELECT s.*, mn_type_cd, strftime(strptime(wr_dt, '%Y%m') + INTERVAL 6 MONTH, 'F%yP%m') AS period,
    [addr1, addr2, addr3][addr_lvl + 1] AS address
FROM share_trend s JOIN menus USING (mn_id)
