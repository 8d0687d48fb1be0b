-- Each address's latest search whose hits share one parcel.
WITH searches AS (
    SELECT regexp_replace(src_adrs, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS address,
        list_filter(hits, lambda h: h <> '') AS found, search_id, searched_ts
    FROM address_searches
)
SELECT address AS src_adrs, found[1] AS bd_mng_no, left(found[1], 19) AS pnu, len(found)::INT AS hit_cnt,
    search_id, make_timestamp(epoch_us(searched_ts)) AS searched_ts
FROM searches
WHERE address <> '' AND list_unique(list_transform(found, lambda h: left(h, 19))) = 1
QUALIFY row_number() OVER (PARTITION BY address ORDER BY searches.searched_ts DESC, search_id DESC) = 1
