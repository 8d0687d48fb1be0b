-- uses: company_representatives, building_latest
WITH parcels AS (SELECT pnu, arg_min(com_addr, bd_mng_no) AS com_addr FROM building_latest GROUP BY pnu), located AS (
    SELECT r.*, if(b.bd_mng_no IS NULL, 'parcel', 'building') AS matched_by,
        string_split(replace(coalesce(b.com_addr, l.com_addr), ' ', ','), ',') AS p, len(p) - 7 AS extra
    FROM company_representatives r
        LEFT JOIN building_latest b ON b.bd_mng_no = r.bd_mng_no
        LEFT JOIN parcels l ON l.pnu = left(r.bd_mng_no, 19)
    WHERE r.com_nm IS NOT NULL
)
SELECT com_rgno, com_nm, matched_by, p[1] AS addr1, if(extra = 1, p[2] || ' ' || p[3], p[2]) AS addr2,
    p[3 + extra] AS addr3d, p[4 + extra] AS dnum, p[5 + extra] AS addr3r, p[6 + extra] AS rnum,
    p[7 + extra] AS post_cd, bldng_cnt
FROM located WHERE extra IN (0, 1)
