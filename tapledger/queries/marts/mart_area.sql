-- uses: end_buyer_lines
WITH located AS (
    SELECT com_rgno, addr1, if(addr1 = '누리특별자치시', '전체', coalesce(addr2, '전체')) AS addr2,
        coalesce(addr3d, '전체') AS addr3d, coalesce(addr3r, '전체') AS addr3r, post_cd
    FROM companies WHERE src = 'master' AND addr1 IS NOT NULL AND post_cd IS NOT NULL
)
SELECT wr_dt, sup_rgno, byr_rgno, item, sum(item_qt) AS qty, sum(l.volume) AS volume, sum(sup_amt) AS amt,
    b.addr1, b.addr2, b.addr3d, b.addr3r, b.post_cd,
    coalesce(s.addr1, '주소없음') AS sup_addr1, coalesce(s.addr2, '주소없음') AS sup_addr2
FROM end_buyer_lines l JOIN located b ON b.com_rgno = byr_rgno LEFT JOIN located s ON s.com_rgno = sup_rgno
GROUP BY ALL
