-- Each stage takes the name of the input table that it replaces.
-- uses: built_base, address_dictionary_upsert, building_latest, menu_item_matches
WITH base_lines AS (FROM built_base WHERE wr_dt = '202301'),
    company_population_amounts AS ({{company_population_amounts}}),
    company_representatives AS ({{company_representatives}}),
    company_refined_addresses AS ({{company_refined_addresses}}),
    new_master AS MATERIALIZED ({{company_master_build}})
FROM (
    WITH companies AS (SELECT *, 'master' AS src FROM new_master),
        tagged_lines AS ({{tagged_base}}),
        end_buyer_lines AS ({{end_buyer_lines}}),
        mart_area AS ({{mart_area}}),
        area_rows AS (FROM ({{area_rows}}) WHERE lvl IN ('L0', 'L1'))
    SELECT * EXCLUDE (wr_dt, addr2, addr3d, addr3r, post_cd) FROM ({{share_area}})
)
