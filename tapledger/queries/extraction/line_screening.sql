-- uses: screened_lines
SELECT iss_id, item_no, feed, wr_dt, valid, notation, loose, strict FROM screened_lines
