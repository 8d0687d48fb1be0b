-- uses: review_sheet
SELECT clean_nm, item_sz, item,
    CASE WHEN abs(amt) >= 500000 THEN 'amount'
         WHEN item_sz <= 200 OR item_sz BETWEEN 330 AND 375 OR item_sz BETWEEN 473 AND 560 OR item_sz IN (640, 700)
              OR item_sz >= 1000 THEN 'size'
         WHEN contains(clean_nm, '라이트') THEN 'name'
         WHEN use_yn = 'Y' AND list_contains(services, 'trend') AND group_cd = 'W' THEN 'whisky_item'
         WHEN contains(types, '09') THEN 'whisky_type'
         WHEN NOT (types = '06' AND item_sz = 750 OR types = '04' AND item_sz IN (720, 900))
         THEN 'default' END AS reason,
    reason IS NOT NULL AS needs_check
FROM review_sheet LEFT JOIN item_master USING (item)
WHERE old_new = 'NEW'
