-- The liquor lines of missing suppliers' buyers, in the month before ('prev') and in the month itself ('now').
-- uses: liquor_lines, missing_supplier_lines
WITH buyers AS (SELECT DISTINCT wr_dt, sup_rgno, byr_rgno FROM missing_supplier_lines)
SELECT b.*, if(l.wr_dt = b.wr_dt, 'now', 'prev') AS period, l.byr_nm, l.item_nm, l.sup_amt
FROM buyers b JOIN liquor_lines l ON l.byr_rgno = b.byr_rgno AND b.wr_dt IN (l.wr_dt, l.next_month)
