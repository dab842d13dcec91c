-- uses: current, daily
SELECT fips, date,
       sum(new_cases) OVER w / 7.0 AS avg_new_cases,
       CAST(count(*) OVER w AS INTEGER) AS n_days
FROM daily
WINDOW w AS (PARTITION BY fips ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
