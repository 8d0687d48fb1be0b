-- The electronic feed's liquor lines with all their columns, and the month that follows each line's own.
-- uses: screened_lines, supplier_conformity
SELECT l.*, strftime(strptime(wr_dt, '%Y%m') + INTERVAL 1 MONTH, '%Y%m') AS next_month
FROM screened_lines l JOIN supplier_conformity s USING (wr_dt, sup_rgno)
WHERE feed = 'dti' AND valid AND notation AND verdict <> 'rejected'
