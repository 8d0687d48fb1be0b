-- uses: screened_lines
SELECT wr_dt, sup_rgno, count(*) AS line_cnt, count(*) FILTER (loose) AS loose_cnt,
    count(*) FILTER (strict) AS strict_cnt, loose_cnt / line_cnt AS ratio,
    CASE WHEN ratio >= 0.5 THEN 'ratio' WHEN strict_cnt > 0 THEN 'strict' ELSE 'rejected' END AS verdict
FROM screened_lines
WHERE feed = 'dti' AND valid
GROUP BY wr_dt, sup_rgno
