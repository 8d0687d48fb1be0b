-- Retailers' on-premise lines with all their columns.
-- uses: liquor_lines, vendor_list_update, channel_classes
SELECT l.*, c.channel_class
FROM liquor_lines l JOIN channel_classes c USING (item_nm)
WHERE byr_rgno IS NOT NULL AND channel_class LIKE 'Y%' AND NOT EXISTS (
    SELECT 1 FROM vendor_list_update v WHERE v.rgno = l.byr_rgno AND (v.since_ym IS NULL OR v.since_ym <= l.wr_dt))
