SELECT clean_nm, item_sz, count(*) AS line_cnt, sum(sup_amt) AS amt, min(iss_dt) AS first_dt,
    abs(amt) >= 500000 AS urgent
FROM base_lines ANTI JOIN item_dictionary USING (clean_nm, item_sz)
GROUP BY clean_nm, item_sz
