versions AS (
  SELECT * FROM case_reports
  QUALIFY row_number() OVER (PARTITION BY fips, CASE WHEN fips IS NULL THEN state END, date, reported_at
                             ORDER BY cases DESC, deaths DESC NULLS LAST) = 1)
SELECT fips, state, county, date, cases, deaths, reported_at AS known_from,
       lead(reported_at) OVER (PARTITION BY fips, CASE WHEN fips IS NULL THEN state END, date ORDER BY reported_at) AS known_until
FROM versions
