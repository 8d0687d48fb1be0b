-- uses: company_master_build
WITH compared AS (
    SELECT com_rgno,
        CASE WHEN n.origin IS NULL THEN 'only_old' WHEN o.src IS NULL THEN 'only_new' ELSE 'changed' END AS outcome,
        concat_ws(',',
            if(o.addr1 IS DISTINCT FROM n.addr1, 'addr1', NULL), if(o.addr2 IS DISTINCT FROM n.addr2, 'addr2', NULL),
            if(o.addr3d IS DISTINCT FROM n.addr3d, 'addr3d', NULL),
            if(o.addr3r IS DISTINCT FROM n.addr3r, 'addr3r', NULL),
            if(o.addr_type IS DISTINCT FROM n.addr_type, 'addr_type', NULL),
            if(o.bldng_cnt IS DISTINCT FROM n.bldng_cnt, 'bldng_cnt', NULL),
            if(o.com_nm IS DISTINCT FROM n.com_nm, 'com_nm', NULL), if(o.dnum IS DISTINCT FROM n.dnum, 'dnum', NULL),
            if(o.post_cd IS DISTINCT FROM n.post_cd, 'post_cd', NULL), if(o.rnum IS DISTINCT FROM n.rnum, 'rnum', NULL)
        ) AS differing
    FROM (FROM companies WHERE src = 'master') o FULL JOIN company_master_build n USING (com_rgno)
)
SELECT com_rgno, outcome, if(outcome = 'changed', differing, '') AS changed_cols
FROM compared WHERE outcome <> 'changed' OR differing <> ''
