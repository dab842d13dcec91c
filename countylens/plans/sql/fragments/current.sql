current AS (
  SELECT fips, state, county, date, cases, deaths, reported_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY fips, CASE WHEN fips IS NULL THEN state END, date
      ORDER BY reported_at DESC, cases DESC, deaths DESC NULLS LAST) AS rn
    FROM case_reports)
  WHERE rn = 1
)
