-- uses: bottle_buyers
SELECT wr_dt, byr_rgno, if(own IS NULL, 'rival', 'loyal') AS segment, volume,
    coalesce(own / nullif(volume, 0), 0) AS own_share,
    (row_number() OVER (PARTITION BY wr_dt, segment ORDER BY volume DESC, seq NULLS FIRST, byr_rgno))::INT AS place
FROM bottle_buyers
WHERE own IS NULL OR own_share >= 0.5
QUALIFY place <= if(own IS NULL, 39000, 1000)
