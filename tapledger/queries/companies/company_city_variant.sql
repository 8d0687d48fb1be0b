WITH parts AS (
    SELECT *, string_split(addr2, ' ') AS p, len(p) = 2 AND p[2] <> '' AS moves,
        if(moves, coalesce(p[2] || ' ' || addr3d, p[2]), addr3d) AS neighbourhood
    FROM companies WHERE src = 'master'
)
SELECT com_rgno, addr1, if(moves, p[1], addr2) AS addr2, neighbourhood AS addr3d, addr3r,
    neighbourhood || coalesce(' ' || addr3r, '') AS addr3
FROM parts
