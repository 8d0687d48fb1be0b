-- uses: eligible_purchases
SELECT wr_dt, byr_rgno, sum(p.amt) AS amt,
    (row_number() OVER (PARTITION BY wr_dt ORDER BY sum(p.amt) DESC, seq NULLS FIRST, byr_rgno))::INT AS place
FROM eligible_purchases p
WHERE in_territory AND mkt_cd IN ('B01', 'B02', 'B03', 'B04', 'S01', 'S02', 'S03')
GROUP BY wr_dt, byr_rgno, seq
QUALIFY place <= 200000
