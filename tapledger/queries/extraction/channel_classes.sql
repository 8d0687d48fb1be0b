WITH texts AS (
    SELECT item_nm, count(*) AS line_cnt, replace(replace(item_nm, ':', ';'), ' ', '') AS t, string_split(t, ';') AS f
    FROM invoice_lines WHERE item_nm IS NOT NULL GROUP BY item_nm
)
SELECT item_nm,
    CASE WHEN len(f) < 4 THEN if(contains(t, ';03;'), 'Y2', 'N')
         WHEN len(f) > 4 THEN if(contains(t, ';03;'), 'Y3', 'N')
         WHEN regexp_matches(if(f[1] IN ('01', '02', '03', '04'), t, substr(t, strpos(t, ';') + 1)),
                             '0[124];[0-9]{0,2};') THEN 'N'
         WHEN length(f[2]) <= 2 AND length(f[3]) <= 2 AND NOT regexp_matches(f[2], '[03()]')
              AND contains(f[4], '가정') THEN 'N1'
         ELSE 'Y1' END AS channel_class,
    line_cnt
FROM texts
