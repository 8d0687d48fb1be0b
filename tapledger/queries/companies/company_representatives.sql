-- uses: company_population_amounts, address_dictionary_upsert
SELECT com_rgno,
    first(d.bd_mng_no ORDER BY pop_order, amt DESC, d.bd_mng_no) FILTER (d.bd_mng_no IS NOT NULL) AS bd_mng_no,
    first(a.com_nm ORDER BY pop_order, amt DESC, a.com_nm) FILTER (a.com_nm <> '') AS com_nm,
    count(DISTINCT d.bd_mng_no)::INT AS bldng_cnt
FROM company_population_amounts a LEFT JOIN address_dictionary_upsert d
    ON d.src_adrs = regexp_replace(a.com_addr, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
GROUP BY com_rgno
HAVING bldng_cnt > 0
