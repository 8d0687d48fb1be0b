-- uses: size_texts
SELECT iss_id, item_no, item_sz, item_qt, size_ml,
    try_cast(regexp_replace(item_qt, '[^0-9.]', '', 'g') AS DOUBLE) * if(sup_amt < 0, -1, 1) + 0 AS qty,
    abs(item_up) AS unit_price
FROM invoice_lines LEFT JOIN size_texts USING (item_sz)
