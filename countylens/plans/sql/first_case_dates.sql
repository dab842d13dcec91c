-- uses: current
SELECT fips, date AS first_date, cases AS first_cases FROM (
  SELECT *, row_number() OVER (PARTITION BY fips ORDER BY date) AS rn FROM current WHERE fips IS NOT NULL AND cases > 0)
WHERE rn = 1
