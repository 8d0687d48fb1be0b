-- The masked figures of a table `cells`, whose last columns are the lists `market` and `own` of volume and amount
-- (in millionths) and companies. Each figure is a quotient of integers in hundredths, with ties to even.
WITH fractions AS (
    SELECT *, [
        [market[1], 10000000], [own[1] * 10000, market[1]], [market[2], 1000000000], [own[2] * 10000, market[2]],
        [market[3] * 100, 1], [own[3] * 10000, market[3]]] AS pairs
    FROM cells
), hundredths AS (
    SELECT * EXCLUDE (pairs), list_transform(pairs, lambda p:
        if(market[3] < 3 OR p[1] IS NULL OR p[2] = 0, 0, sign(p[1]) * sign(p[2]) * (abs(p[1]) // abs(p[2])
            + (2 * (abs(p[1]) % abs(p[2])) + (abs(p[1]) // abs(p[2])) % 2 > abs(p[2]))::INT))::BIGINT * 0.01) AS f
    FROM fractions
)
SELECT * EXCLUDE (market, own, f),
    f[1]::DECIMAL(18, 2) AS qt_market, f[2]::DECIMAL(18, 2) AS qt_ms, f[3]::DECIMAL(18, 2) AS amt_market,
    f[4]::DECIMAL(18, 2) AS amt_ms, f[5]::DECIMAL(18, 2) AS com_market, f[6]::DECIMAL(18, 2) AS com_ms,
    if(market[3] < 3, 'Y', '') AS yn
FROM hundredths
