-- Each distinct size text in millilitres.
WITH steps AS (
    SELECT DISTINCT item_sz,
        translate(replace(upper(item_sz), ' ', ''), '리ℓ,', 'LL.') AS t,
        try_cast(regexp_extract(regexp_replace(regexp_replace(t, '\*[0-9]+', '', 'g'), '-[0-9]+', '', 'g'),
            '[0-9]*\.?[0-9]+') AS DOUBLE) AS n
    FROM invoice_lines
)
SELECT item_sz, if(regexp_matches(t, '[0-9]L') OR n <= 30, n * 1000, n) AS size_ml FROM steps
