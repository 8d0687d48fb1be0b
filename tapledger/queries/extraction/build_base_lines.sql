-- uses: built_base
SELECT * EXCLUDE (sup_nm, sup_addr, byr_nm, byr_addr, item_nm) FROM built_base
