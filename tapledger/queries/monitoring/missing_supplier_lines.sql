-- The last liquor lines of missing suppliers, dated by the month in which they are missed.
-- uses: liquor_lines
SELECT next_month AS wr_dt, sup_rgno, sup_nm, byr_rgno, sup_amt
FROM liquor_lines p
WHERE p.next_month IN (SELECT l.wr_dt FROM liquor_lines l)
    AND NOT EXISTS (SELECT 1 FROM liquor_lines l WHERE l.wr_dt = p.next_month AND l.sup_rgno = p.sup_rgno)
