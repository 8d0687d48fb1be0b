WITH offered AS (
    SELECT *, unnest(list_distinct(services)) AS service_cd, regexp_extract(item_id, '[0-9]+$') AS digits,
        CASE WHEN length(digits) BETWEEN 1 AND 18 THEN try_cast(digits AS BIGINT) END AS id_no
    FROM item_master WHERE use_yn = 'Y'
)
SELECT service_cd, item, group_cd,
    (rank() OVER (PARTITION BY service_cd, group_cd ORDER BY id_no NULLS FIRST))::INT AS list_no,
    id_no, item_id, brnd_nm, mfg_nm, vsl_size
FROM offered
