WITH RECURSIVE usage AS (SELECT DISTINCT clean_nm, item_sz, nullif(barcode, '') AS barcode FROM base_lines),
links AS (SELECT DISTINCT a.barcode, b.barcode AS other FROM usage a JOIN usage b USING (clean_nm, item_sz)),
reach(barcode, other) AS (
    FROM links UNION SELECT r.barcode, l.other FROM reach r JOIN links l ON l.barcode = r.other
), members AS (
    SELECT clean_nm, item_sz, if(min(other) IS NULL, [clean_nm, item_sz::VARCHAR], [min(other)]) AS cluster
    FROM usage LEFT JOIN reach USING (barcode) GROUP BY clean_nm, item_sz
), clusters AS (
    SELECT cluster, first(clean_nm ORDER BY clean_nm, item_sz) AS root_nm,
        first(item_sz ORDER BY clean_nm, item_sz) AS root_sz,
        count(*) AS key_cnt, count(DISTINCT item) AS tag_cnt
    FROM members LEFT JOIN (FROM item_dictionary WHERE saw <> '안봄') USING (clean_nm, item_sz) GROUP BY cluster
)
SELECT * EXCLUDE (cluster) FROM members JOIN clusters USING (cluster)
