-- uses: liquor_lines
WITH opening AS (SELECT DISTINCT code AS rgno FROM control_lists WHERE list_cd = 'vendor')
SELECT rgno, NULL::VARCHAR AS since_ym FROM opening
UNION ALL
SELECT sup_rgno, min(wr_dt) FROM liquor_lines WHERE sup_rgno NOT IN (FROM opening) GROUP BY sup_rgno
