-- The rows of all three marts by population, with their maker and whether it is the client.
-- uses: mart_area, mart_trend, mart_matrix
SELECT if(group_cd = 'S', 'area_soju', 'area_' || prod_cd || '_beer') AS pop, wr_dt, sup_rgno, byr_rgno, volume,
    amt AS amount, mfg_nm AS maker, mfg_nm = 'Velmora' AS is_own
FROM mart_area JOIN item_master USING (item)
WHERE group_cd = 'S' OR group_cd = 'B' AND prod_cd IN ('domestic', 'import')
UNION ALL
SELECT if(t.group_cd = 'B', 'trend_beer', 'trend_whisky'), wr_dt, sup_rgno, byr_rgno, volume, sup_amt, dist_nm,
    dist_nm = 'Quorrin'
FROM mart_trend t JOIN item_master USING (item) WHERE t.group_cd IN ('B', 'W')
UNION ALL
SELECT 'matrix_beer', wr_dt, sup_rgno, byr_rgno, volume, sup_amt, dist_nm, dist_nm = 'Halvek'
FROM mart_matrix JOIN item_master USING (item)
