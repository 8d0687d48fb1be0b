-- uses: liquor_lines
WITH RECURSIVE links AS (
    SELECT wr_dt, sup_rgno, byr_rgno FROM liquor_lines WHERE sup_rgno <> byr_rgno GROUP BY ALL HAVING sum(sup_amt) > 0
), walks(wr_dt, rgno, steps) AS (
    SELECT wr_dt, sup_rgno, 0 FROM links WHERE sup_rgno IN (SELECT code FROM control_lists WHERE list_cd = 'plant')
    UNION
    SELECT w.wr_dt, l.byr_rgno, w.steps + 1 FROM walks w JOIN links l ON l.wr_dt = w.wr_dt AND l.sup_rgno = w.rgno
    WHERE w.steps < (SELECT count(DISTINCT sup_rgno) FROM links)
), tiers AS (SELECT wr_dt, rgno, min(steps) AS tier FROM walks GROUP BY ALL)
SELECT t.*,
    (SELECT min(l.sup_rgno) FROM links l JOIN tiers s ON s.wr_dt = l.wr_dt AND s.rgno = l.sup_rgno
     WHERE l.wr_dt = t.wr_dt AND l.byr_rgno = t.rgno AND s.tier = t.tier - 1) AS via,
    NOT EXISTS (FROM links l WHERE l.wr_dt = t.wr_dt AND l.sup_rgno = t.rgno) AS is_end
FROM tiers t
