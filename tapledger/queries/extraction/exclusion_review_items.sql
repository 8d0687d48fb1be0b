-- uses: pending_lines
SELECT wr_dt, item_nm, count(*) AS line_cnt, count(DISTINCT sup_rgno) AS sup_cnt FROM pending_lines GROUP BY ALL
