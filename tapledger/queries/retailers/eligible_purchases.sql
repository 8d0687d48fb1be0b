-- The area mart's rows of eligible buyers and products with a market code, with the province's territory.
-- uses: mart_area, market_items
SELECT a.*, k.mkt_cd, i.group_cd, i.vsl_type_cd, i.vsl_size, i.mfg_nm, t.code IS NOT NULL AS in_territory, t.seq
FROM mart_area a JOIN market_items k USING (item) JOIN item_master i USING (item)
    JOIN companies c ON c.com_rgno = a.byr_rgno AND c.src = 'master'
    LEFT JOIN (SELECT DISTINCT code, seq FROM control_lists WHERE list_cd = 'territory') t ON t.code = a.addr1
WHERE c.addr_type IN ('NEW', 'FIX') AND c.bldng_cnt > 0
