october AS (
  SELECT fips, date, cases, deaths FROM (
    SELECT *, row_number() OVER (PARTITION BY fips ORDER BY date DESC) AS rn
    FROM current WHERE fips IS NOT NULL AND date >= DATE '2020-10-01' AND date < DATE '2020-11-01')
  WHERE rn = 1
)
