-- uses: keyed_reviews
WITH traded AS (SELECT clean_nm, item_sz, count(*) AS cnt FROM base_lines GROUP BY ALL), findings AS (
    SELECT 'row_count' AS check_nm, count(*) - (SELECT count(*) FROM traded) AS cnt FROM tag_reviews
    UNION ALL BY NAME
    SELECT 'bad_key' AS check_nm, count(*) - (SELECT count(*) FROM keyed_reviews) AS cnt FROM tag_reviews
    UNION ALL BY NAME
    SELECT 'repeated_key' AS check_nm, clean_nm, item_sz, count(*) AS cnt FROM keyed_reviews GROUP BY ALL HAVING cnt > 1
    UNION ALL BY NAME
    SELECT 'unknown_item' AS check_nm, item, count(*) AS cnt
    FROM (SELECT coalesce(item, '') AS item FROM tag_reviews) ANTI JOIN item_master USING (item) GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'untagged_key' AS check_nm, *
    FROM traded ANTI JOIN (FROM keyed_reviews WHERE item <> '') USING (clean_nm, item_sz)
)
SELECT check_nm, clean_nm, item_sz, item, cnt FROM findings WHERE cnt <> 0
