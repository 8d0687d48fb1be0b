-- uses: mart_area, mart_trend, mart_matrix, share_trend, share_area, share_supplier_region
-- uses: retailer_ratios, share_brand, share_matrix, transaction_feed
SELECT 'mart_area' AS dataset, 'mart' AS stage, count(*) AS row_cnt FROM mart_area WHERE wr_dt = '202209'
UNION ALL SELECT 'mart_trend', 'mart', count(*) FROM mart_trend WHERE wr_dt = '202209'
UNION ALL SELECT 'mart_matrix', 'mart', count(*) FROM mart_matrix WHERE wr_dt = '202209'
UNION ALL SELECT 'share_trend', 'agg', count(*) FROM share_trend WHERE wr_dt = '202209'
UNION ALL SELECT 'share_area', 'agg', count(*) FROM share_area WHERE wr_dt = '202209'
UNION ALL SELECT 'share_supplier_region', 'agg', count(*) FROM share_supplier_region WHERE wr_dt = '202209'
UNION ALL SELECT 'retailer_ratios', 'agg', count(*) FROM retailer_ratios WHERE wr_dt = '202209'
UNION ALL SELECT 'share_brand', 'agg', count(*) FROM share_brand WHERE wr_dt = '202209'
UNION ALL SELECT 'share_matrix', 'agg', count(*) FROM share_matrix WHERE wr_dt = '202209'
UNION ALL SELECT 'transaction_feed', 'agg', count(*) FROM transaction_feed WHERE wr_dt = '202209'
