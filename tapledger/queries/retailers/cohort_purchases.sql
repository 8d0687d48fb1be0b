-- Each cohort retailer's purchases per market code, with its province's totals; cases are in 108 millionths.
-- uses: eligible_purchases, cohort_top_amount
WITH sums AS (
    SELECT wr_dt, byr_rgno, mkt_cd, addr1, if(contains(mkt_cd, 'S'), 10000, 10800) AS weight,
        sum(volume) * weight AS cases, sum(p.amt) AS spent,
        sum(if(mfg_nm = 'Velmora', volume, 0)) * weight AS own_cases, sum(if(mfg_nm = 'Velmora', p.amt, 0)) AS own_spent
    FROM eligible_purchases p SEMI JOIN cohort_top_amount USING (wr_dt, byr_rgno)
    GROUP BY wr_dt, byr_rgno, mkt_cd, addr1
)
SELECT *, sum(cases) OVER province AS all_cases, sum(spent) OVER province AS all_spent
FROM sums WINDOW province AS (PARTITION BY wr_dt, addr1)
