WITH docs AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents),
lines AS (
    SELECT serial, place, line, regexp_extract_all(line, '[^\x20\x09-\x0D]+') AS words
    FROM (SELECT serial, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
          FROM (SELECT serial, string_split(body, chr(10)) AS parts FROM docs))),
judged AS (
    SELECT *, CASE
        WHEN len(words) = 0 THEN NULL
        WHEN regexp_matches(line, '^[^\pL\pN]*(?i:back to top|click here|contact us|home|log in|log out|menu|next page'
                || '|previous page|read more|search|share this|sign in|sign up|skip to content)[^\pL\pN.]*$')
            OR 5 * len(regexp_extract_all(line, '[|›•·]|[\s\v][>/][\s\v]')) > greatest(len(words), 5) THEN 'navigation'
        WHEN len(words) <= 30 AND regexp_matches(line, '(?i)all rights reserved|alle rechte vorbehalten'
                || '|todos los derechos reservados|tous droits réservés|licensed under|released under the'
                || '|privacy policy|cookie policy|uses cookies|use of cookies|terms of use|terms of service'
                || '|enable javascript|javascript is disabled|lorem ipsum') THEN 'boilerplate'
        WHEN NOT regexp_matches(line, '[.!?…:;]["''”’»)\]]*([\s\v]|$)|[。！？।؟]')
            OR 5 * len(regexp_extract_all(line, '[!?#*$%&@^~=+]{2,}')) > greatest(len(words), 5) THEN 'punctuation'
        END AS failed
    FROM lines),
by_line AS (
    SELECT serial,
        count(*) FILTER (len(words) > 0) - count(DISTINCT line) FILTER (len(words) > 0) AS n_dup_lines,
        count(*) FILTER (failed = 'navigation') AS n_navigation_lines,
        count(*) FILTER (failed = 'boilerplate') AS n_boilerplate_lines,
        count(*) FILTER (failed = 'punctuation') AS n_punctuation_lines,
        sum(length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')))::BIGINT AS word_chars,
        coalesce(sum(length(array_to_string(words, ''))) FILTER (failed IS NOT NULL), 0)::BIGINT AS lost_chars,
        md5(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (failed IS NULL), '')) AS clean_md5
    FROM judged GROUP BY serial),
windows AS (
    SELECT serial, place, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS width
    FROM (SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM docs)
    WINDOW ahead AS (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)),
repeats AS (
    SELECT serial, count(DISTINCT covered) AS words
    FROM (SELECT serial, unnest(range(place, place + 8)) AS covered
          FROM (SELECT * FROM windows WHERE width = 8 QUALIFY count(*) OVER (PARTITION BY serial, passage) > 1))
    GROUP BY serial),
measured AS (
    SELECT doc_id, by_line.*, len(docs.words) AS n_words, len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
        coalesce(repeats.words, 0) AS n_repeat_words,
        CASE WHEN n_words < 20 THEN 'too_short' WHEN 100 * n_repeat_words > 30 * n_words THEN 'repetitive'
            WHEN 100 * lost_chars > 50 * word_chars THEN 'lost_text' END AS reject_reason
    FROM docs JOIN by_line USING (serial) LEFT JOIN repeats USING (serial))
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    coalesce(reject_reason <> 'lost_text', false) AS base_failed, reject_reason IS NULL AS kept, reject_reason,
    n_navigation_lines, n_boilerplate_lines, n_punctuation_lines, lost_chars, clean_md5
FROM measured
