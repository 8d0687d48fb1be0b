-- uses: cohort_purchases
SELECT wr_dt, byr_rgno, mkt_cd, addr1, 100 * cases / nullif(all_cases, 0) AS qt_ratio,
    100 * spent / nullif(all_spent, 0) AS amt_ratio, 100 * own_cases / nullif(all_cases, 0) AS qt_own_ratio,
    100 * own_spent / nullif(all_spent, 0) AS amt_own_ratio
FROM cohort_purchases
