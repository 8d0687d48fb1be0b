WITH RECURSIVE docs AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
shingles AS MATERIALIZED (
    SELECT DISTINCT serial, string_agg(word, ' ') OVER ahead AS shingle
    FROM (SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW ahead AS (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
    QUALIFY count(*) OVER ahead = 3 OR place = 1),
sized AS (SELECT *, count(*) OVER (PARTITION BY serial) AS size FROM shingles),
links AS MATERIALIZED (
    SELECT a.serial, b.serial AS other
    FROM sized a JOIN sized b ON a.shingle = b.shingle AND a.serial <> b.serial
    GROUP BY a.serial, b.serial, a.size, b.size
    HAVING 100 * count(*) >= 90 * (a.size + b.size - count(*))),
reached(serial, doc_id) AS (
    SELECT serial, doc_id FROM docs
    UNION SELECT links.other, reached.doc_id FROM reached JOIN links USING (serial))
SELECT doc_id, coalesce(n_shingles, 0) AS n_shingles, component_id, coalesce(n_links, 0) AS n_links
FROM docs
JOIN (SELECT serial, min(doc_id) AS component_id FROM reached GROUP BY serial) USING (serial)
LEFT JOIN (SELECT serial, count(*) AS n_shingles FROM shingles GROUP BY serial) USING (serial)
LEFT JOIN (SELECT serial, count(*) AS n_links FROM links GROUP BY serial) USING (serial)
