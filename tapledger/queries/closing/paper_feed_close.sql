-- Each stage takes the name of the input table or of the electronic feed's statement that it replaces.
-- uses: screened_lines, channel_classes, item_code_parsing, item_name_cleaning, size_texts
-- uses: address_dictionary_upsert, building_latest, market_items
WITH liquor_lines AS MATERIALIZED (
        FROM screened_lines
        WHERE feed = 'inv' AND valid AND notation
            AND sup_rgno NOT IN (SELECT code FROM control_lists WHERE list_cd = 'non_liquor')
    ),
    vendor_list_update AS MATERIALIZED ({{vendor_list_update}}),
    on_premise_rows AS ({{on_premise_rows}}),
    base_lines AS MATERIALIZED (FROM ({{built_base}}) WHERE wr_dt = '202301'),
    company_population_amounts AS ({{company_population_amounts}}),
    company_representatives AS ({{company_representatives}}),
    company_refined_addresses AS ({{company_refined_addresses}}),
    new_master AS MATERIALIZED ({{company_master_build}})
FROM (
    WITH companies AS (SELECT *, 'master' AS src FROM new_master),
        tagged_lines AS ({{tagged_base}}),
        end_buyer_lines AS ({{end_buyer_lines}}),
        mart_area AS ({{mart_area}}),
        eligible_purchases AS MATERIALIZED ({{eligible_purchases}}),
        cohort_top_amount AS ({{cohort_post_codes}}),
        cohort_purchases AS ({{cohort_purchases}})
    SELECT wr_dt, '902301' AS area_ym, * EXCLUDE (wr_dt) FROM ({{retailer_ratios}})
)
