-- uses: menu_item_matches
WITH offered AS (SELECT DISTINCT unnest(services) AS service_cd, item, group_cd FROM item_master WHERE use_yn = 'Y')
SELECT service_cd, item, group_cd, count(iss_id) AS line_cnt, coalesce(sum(sup_amt), 0) AS amt
FROM offered ANTI JOIN (FROM menu_item_matches JOIN menus USING (mn_id)) USING (service_cd, item)
    LEFT JOIN tagged_lines USING (item)
WHERE service_cd IN ('area', 'trend')
GROUP BY ALL
