-- uses: screened_lines
WITH dated AS (
    SELECT *, CASE WHEN regexp_full_match(iss_dt, '[0-9]{8}') THEN try_strptime(iss_dt, '%Y%m%d') END AS issued
    FROM screened_lines
)
SELECT feed, if(issued IS NULL, 'unknown', iss_dt) AS issue_day, count(*) AS line_cnt,
    count(*) FILTER (valid AND notation) AS notation_cnt, sum(if(valid AND notation, sup_amt, 0)) AS amt,
    count(*) FILTER (epoch_us(rcv_ts) >= epoch_us(issued + INTERVAL 10 DAY)) AS late_cnt
FROM dated GROUP BY ALL
