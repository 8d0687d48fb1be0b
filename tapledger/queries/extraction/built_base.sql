-- The base as built from the raw feed, with names, addresses and the raw item text.
-- uses: on_premise_rows, item_code_parsing, item_name_cleaning, size_texts
SELECT iss_id, item_no, wr_dt, iss_dt, sup_rgno, sup_nm, sup_addr, byr_rgno, byr_nm, byr_addr, item_nm,
    clean_nm, size_ml AS item_sz, barcode, type_cd, '03' AS channel,
    abs(item_qt::DOUBLE) * sign(sup_amt) AS item_qt, abs(item_up) AS item_up, sup_amt, tax_amt
FROM on_premise_rows
    JOIN item_code_parsing USING (item_nm) JOIN item_name_cleaning USING (item_nm) JOIN size_texts USING (item_sz)
WHERE clean_nm IS NOT NULL AND size_ml IS NOT NULL
