-- Every raw line with its four flags.
WITH separated AS (
    SELECT *,
        CASE WHEN len(string_split(item_nm, ';')) - 1 BETWEEN 1 AND 6 THEN split_part(item_nm, ';', 1)
             WHEN len(string_split(item_nm, ':')) - 1 BETWEEN 2 AND 3 THEN split_part(item_nm, ':', 1) END AS head,
        replace(replace(item_nm, ' ', ''), chr(11), chr(9)) AS squeezed
    FROM invoice_lines
), counted AS (
    SELECT *, len(regexp_extract_all(head, '[0-9]')) AS digits FROM separated
)
SELECT * EXCLUDE (head, squeezed, digits),
    coalesce(item_nm IS NOT NULL AND item_sz IS NOT NULL AND item_up IS NOT NULL AND sup_amt <> 0
        AND regexp_full_match(item_qt, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
        AND try_cast(item_qt AS DOUBLE) <> 0, false) AS valid,
    coalesce(regexp_matches(item_nm, '[:;][0-9]{0,2}[:;]') OR regexp_matches(item_nm, '[0-9]{10};'), false) AS notation,
    coalesce(head = '' OR (digits >= 10 AND 3 * digits > 10 * (length(head) - digits)), false) AS loose,
    coalesce(regexp_matches(squeezed, '^\s*[0-9]{10,}\s*;\s*[0-9]{0,2}\s*;\s*[0-9]{2}[^0-9]')
        OR regexp_matches(squeezed, '^\s*[0-9]{10,}\s*:\s*[0-9]{0,2}\s*:\s*[0-9]{2}[^0-9]')
        OR regexp_matches(squeezed, '^;\s*[0-9]{2}\s*;([0-9]{2})?[^0-9]')
        OR regexp_matches(squeezed, '^:\s*[0-9]{2}\s*:([0-9]{2})?[^0-9]'), false) AS strict
FROM counted
