-- uses: supplier_conformity, liquor_lines
SELECT wr_dt, sup_rgno, line_cnt, verdict, count(iss_id) AS liquor_cnt, coalesce(sum(sup_amt), 0) AS liquor_amt
FROM supplier_conformity LEFT JOIN liquor_lines USING (wr_dt, sup_rgno)
GROUP BY ALL
