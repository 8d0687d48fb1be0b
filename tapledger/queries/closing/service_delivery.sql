-- uses: share_area_export, share_supplier_region, menu_catalogue, retailer_sheet, retailer_ratios
-- uses: trend_web_view, trend_export, share_brand, share_matrix, transaction_feed
WITH sets AS (
    SELECT set_no, coalesce(sum(row_cnt), 0)::BIGINT AS shares, count(set_cd) AS areas
    FROM range(1, 7) t(set_no) LEFT JOIN (FROM share_area_export WHERE ym = '202209') ON set_cd = 'ANVR0' || set_no
    GROUP BY set_no
), counted AS (
    SELECT 'area' AS client, 'ANVR0' || set_no AS output_nm, shares AS row_cnt FROM sets
    UNION ALL SELECT 'area', 'ADDR0' || set_no, areas FROM sets
    UNION ALL SELECT 'area', 'ANVR13', count(*) FROM share_supplier_region WHERE wr_dt = '202209'
    UNION ALL SELECT 'area', 'CD_DIMENSION', count(*) FROM menu_catalogue WHERE service_cd = 'area'
    UNION ALL SELECT 'area', 'CD_ANVR', 7
    UNION ALL SELECT 'area', 'LV2W_MAP', count(DISTINCT (code, code2)) FROM control_lists WHERE list_cd = 'wide_region'
    UNION ALL SELECT 'retailer', 'COMP_INFO', count(*) FROM retailer_sheet WHERE wr_dt = '202209'
    UNION ALL SELECT 'retailer', 'ANALYSIS_RESULT', count(*) FROM retailer_ratios WHERE wr_dt = '202209'
    UNION ALL SELECT 'trend', 'web', count(*) FROM trend_web_view
    UNION ALL SELECT 'trend', 'export', count(*) FROM trend_export WHERE period = 'F23P03'
    UNION ALL SELECT 'trend', 'marker', 1
    UNION ALL
    SELECT 'brand', name, (SELECT count(*) FROM share_brand WHERE wr_dt = '202209' AND report = name)
    FROM unnest(['soju', 'beer']) t(name)
    UNION ALL
    SELECT 'matrix', name, (SELECT count(*) FROM share_matrix WHERE wr_dt = '202209' AND category = name)
    FROM unnest(['Total', 'Draught', 'Normal', 'Others']) t(name)
    UNION ALL SELECT 'transaction', 'lines', count(*) FROM transaction_feed WHERE wr_dt = '202209'
)
SELECT *, CASE output_nm
    WHEN 'COMP_INFO' THEN
        'YM,VAT_NO,RETAILER_NAME,ADDRESS,LEVEL1,LEVEL2,LEVEL3,POST_CD,ADDRESS_CNT,TERRITORY,QT_TERRITORY,AMT_TERRITORY'
    WHEN 'ANALYSIS_RESULT' THEN 'YM,VAT_NO,MARKET_CODE,QT_RETAILER_RATIO,AMT_RETAILER_RATIO,QT_HJ_RATIO,AMT_HJ_RATIO'
    END AS retailer_header
FROM counted
