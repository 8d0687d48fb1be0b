-- Each eligible buyer's monthly volume of 500 ml bottled beer, and the client's part of it.
-- uses: eligible_purchases
SELECT wr_dt, byr_rgno, seq, sum(p.volume) AS volume, sum(p.volume) FILTER (mfg_nm = 'Velmora') AS own
FROM eligible_purchases p
WHERE group_cd = 'B' AND vsl_type_cd = 'BOTTLE' AND vsl_size = 500
GROUP BY ALL
