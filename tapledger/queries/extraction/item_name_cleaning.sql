-- uses: item_code_parsing
WITH steps AS (
    SELECT item_nm,
        translate(item_text, '[{<]}>' || chr(11), '((()))' || chr(9)) AS bracketed,
        regexp_replace(bracketed,
            '[★☆▲!#$*/@_+~`^&=?\\-]|\(?RFID\)?|\(?(유흥|가정|일반|할인|면세)용?\)?|\([유가일할|]\)|^\s+|\s+$', '', 'g') AS bare,
        replace(translate(bare, '˚ℓ入本大中小紙生', '도L입본대중소지생'), '㎖', 'ML') AS spelt,
        upper(regexp_replace(replace(replace(spelt, chr(12288), ''), 'RFID', ''), '\s+', ' ', 'g')) AS spaced,
        regexp_replace(ltrim(nullif(spaced, ''), '''"():.%'), '[''"()]', '', 'g') AS unquoted
    FROM item_code_parsing
)
SELECT item_nm, replace(replace(unquoted, 'RFID', ''), ' ', '') AS clean_nm FROM steps
