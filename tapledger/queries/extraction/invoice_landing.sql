SELECT feed, wr_dt, count(*) AS line_cnt, count(DISTINCT iss_id) AS invoice_cnt, sum(coalesce(sup_amt, 0)) AS amt,
    count(*) FILTER (epoch_us(rcv_ts) >= epoch_us(strptime(wr_dt || '11', '%Y%m%d') + INTERVAL 1 MONTH)) AS late_cnt
FROM invoice_lines
GROUP BY ALL
