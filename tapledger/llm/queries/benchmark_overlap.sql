WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
items AS (
    SELECT item_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words, least(len(words), 13) AS width
    FROM benchmark),
item_windows AS (
    SELECT item_id, width, array_to_string(words[place:place + width - 1], ' ') AS passage
    FROM (SELECT *, unnest(range(1, len(words) - width + 2)) AS place FROM items WHERE len(words) > 0)),
ahead AS (
    SELECT serial, place,
        list(word) OVER (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS words
    FROM (SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)),
doc_windows AS (
    SELECT serial, place, width, array_to_string(words[1:width], ' ') AS passage
    FROM ahead JOIN (SELECT DISTINCT width FROM item_windows) ON width <= len(words)),
hits AS (
    SELECT serial, count(DISTINCT covered) AS n_hit, list_sort(list(DISTINCT item_id::VARCHAR)) AS ids
    FROM (SELECT serial, item_id, unnest(range(place, place + width)) AS covered
          FROM doc_windows JOIN item_windows USING (passage, width))
    GROUP BY serial)
SELECT doc_id, len(words) AS n_words, coalesce(hits.n_hit, 0) AS n_hit, coalesce(len(ids), 0) AS n_items,
    sha256(coalesce(array_to_string(ids, ','), '')) AS items_sha256,
    coalesce(20 * hits.n_hit >= len(words), false) AS contaminated
FROM docs LEFT JOIN hits USING (serial)
