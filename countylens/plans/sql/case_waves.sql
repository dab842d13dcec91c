-- uses: current, daily
people AS (SELECT county_fips AS fips, max(population) AS population FROM county_population WHERE year = 2020 AND population >= 1 GROUP BY 1),
rates AS (
  SELECT fips, date, round(100000 * (sum(new_cases) OVER w / 7.0) / population, 6) AS rate
  FROM daily JOIN people USING (fips)
  WINDOW w AS (PARTITION BY fips ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)),
high AS (SELECT *, date - lag(date) OVER (PARTITION BY fips ORDER BY date) AS apart FROM rates WHERE rate >= 10),
numbered AS (
  SELECT *, CAST(sum(CASE WHEN apart <= 14 THEN 0 ELSE 1 END) OVER (PARTITION BY fips ORDER BY date) AS INTEGER) AS wave FROM high),
found AS (
  SELECT fips, wave, min(date) AS start_date, arg_max(date, (rate, -epoch(date))) AS peak_date, max(date) AS end_date,
         CAST(count(*) AS INTEGER) AS high_days, max(rate) AS peak_rate
  FROM numbered GROUP BY 1, 2)
SELECT f.*, (SELECT CAST(sum(d.new_cases) AS BIGINT) FROM daily d WHERE d.fips = f.fips AND d.date BETWEEN f.start_date AND f.end_date) AS new_cases
FROM found f
