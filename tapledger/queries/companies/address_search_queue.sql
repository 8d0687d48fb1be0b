-- uses: liquor_lines
WITH typed AS (
    SELECT DISTINCT regexp_replace(unnest([sup_addr, byr_addr]), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS src_adrs
    FROM liquor_lines
)
SELECT src_adrs,
    regexp_replace(regexp_replace(regexp_replace(src_adrs, '\([^)]*\)', '', 'g'), '[0-9]층', '', 'g'),
        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS search_text
FROM typed WHERE src_adrs <> ''
