-- uses: address_dictionary_upsert, building_latest
WITH liquor_lines AS (FROM base_lines), queue AS ({{address_search_queue}}), unresolved AS (
    SELECT src_adrs, list_filter(regexp_split_to_array(search_text, '[ ,]'), lambda w: w <> '') AS words
    FROM queue ANTI JOIN address_dictionary_upsert USING (src_adrs)
), pairs AS (
    SELECT *, unnest(words) AS name, unnest(words[2:]) AS number FROM unresolved
), places AS (
    SELECT *, unnest([rd_nm, bjd_nm]) AS name, unnest([road_no, jibeon]) AS number FROM building_latest
), candidates AS (
    SELECT DISTINCT src_adrs, bd_mng_no, pnu
    FROM pairs JOIN places USING (name, number)
    WHERE starts_with(sd_nm, words[1])
        AND list_has_all(words, list_filter(string_split(sgg_nm, ' '), lambda w: w <> ''))
)
SELECT src_adrs, count(c.bd_mng_no) AS candidate_cnt,
    CASE WHEN count(DISTINCT pnu) = 1 THEN min(c.bd_mng_no) END AS bd_mng_no
FROM unresolved LEFT JOIN candidates c USING (src_adrs)
GROUP BY src_adrs
