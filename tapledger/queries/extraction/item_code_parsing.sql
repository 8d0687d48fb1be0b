WITH texts AS (SELECT DISTINCT item_nm FROM invoice_lines WHERE item_nm IS NOT NULL), parts AS (
    SELECT item_nm,
        string_split(rtrim(item_nm, ';'), ';') AS fields,
        string_split(regexp_replace(regexp_replace(item_nm, '[- \x{3000}]', '', 'g'),
            '[0-9]{10,}[:;,]|((0?[1-9]|1[0-3])?[:;,])+', '//', 'g'), '//') AS pieces,
        regexp_extract_all(regexp_replace(item_nm, '[- \t]', '', 'g'), '([0-9]{13})[:;,]', 1) AS barcodes,
        regexp_extract_all(regexp_replace(regexp_replace(
            if(contains(item_nm, ';'), item_nm, replace(item_nm, ':', ';')), '[ \t]', '', 'g'),
            '[0-9]{3,}[:;,]', '', 'g'), '([0-9]{1,2});', 1) AS codes
    FROM texts
)
SELECT item_nm,
    if(len(fields) IN (3, 4), fields[-1], list_filter(pieces, lambda p: regexp_matches(p, '[^0-9]'))[1]) AS item_text,
    CASE WHEN len(barcodes) > 0 THEN 'R' || array_to_string(barcodes, ' ') END AS barcode,
    CASE WHEN codes[-1]::INT BETWEEN 1 AND 13 THEN lpad(codes[-1], 2, '0') END AS type_cd
FROM parts
