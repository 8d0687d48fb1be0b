SELECT feed, wr_dt, sup_rgno, count(*) AS line_cnt, count(DISTINCT iss_id) AS invoice_cnt,
    sum(coalesce(sup_amt, 0)) AS amt
FROM (SELECT DISTINCT * EXCLUDE (rcv_ts) FROM invoice_lines)
GROUP BY ALL
