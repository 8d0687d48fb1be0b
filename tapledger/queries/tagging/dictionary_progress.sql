-- uses: dictionary_merge
WITH counts AS (
    SELECT saw, count(*) FILTER (origin IS NULL) AS before_cnt, count(origin) AS after_cnt,
        (SELECT count(*) FROM dictionary_merge) AS whole
    FROM (SELECT saw, origin FROM dictionary_merge UNION ALL SELECT saw, NULL FROM item_dictionary)
    GROUP BY saw
)
SELECT saw, saw <> '안봄' AS reviewed, before_cnt, after_cnt, after_cnt - before_cnt AS gap,
    ((2000 * before_cnt + whole) // (2 * whole) * 0.1)::DECIMAL(5, 1) AS before_pct,
    ((2000 * after_cnt + whole) // (2 * whole) * 0.1)::DECIMAL(5, 1) AS after_pct
FROM counts
