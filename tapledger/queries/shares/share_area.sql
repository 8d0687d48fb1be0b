-- uses: area_rows, menu_item_matches
WITH sums AS (
    SELECT wr_dt, mn_id, lvl, addr1, addr2, addr3d, addr3r, post_cd, role_cd,
        [sum(qt), sum(amt), count(DISTINCT byr_rgno)] AS figures
    FROM area_rows JOIN menu_item_matches USING (item) JOIN menus USING (mn_id)
    WHERE service_cd = 'area' AND crtn_ym <= wr_dt
    GROUP BY ALL
), cells AS (
    SELECT d.* EXCLUDE (role_cd, figures), d.figures AS market, n.figures AS own
    FROM (FROM sums WHERE role_cd = 'deno') d LEFT JOIN (FROM sums WHERE role_cd = 'nume') n
        USING (wr_dt, mn_id, lvl, addr1, addr2, addr3d, addr3r, post_cd)
)
FROM ({{published_figures}})
