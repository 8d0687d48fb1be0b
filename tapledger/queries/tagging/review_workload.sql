WITH totals AS (
    SELECT count(*) AS whole, count(*) FILTER (category_idx IN ('1', '2', '6') AND predict_label = '1') AS by_hand
    FROM tag_reviews WHERE saw = '안봄'
), counts AS (
    SELECT unnest(['auto', 'manual', 'total']) AS kind, unnest([whole - by_hand, by_hand, whole]) AS cnt, whole
    FROM totals
)
SELECT kind, cnt, ((2000 * cnt + whole) // nullif(2 * whole, 0) * 0.1)::DECIMAL(5, 1) || '%' AS pct FROM counts
