daily AS (
  SELECT fips, state, county, date, cases,
         lag(cases) OVER w AS previous_cases,
         CAST(CASE WHEN lag(date) OVER w IS NULL THEN cases ELSE cases - lag(cases) OVER w END AS BIGINT) AS new_cases,
         CAST(CASE WHEN lag(date) OVER w IS NULL THEN deaths ELSE deaths - lag(deaths) OVER w END AS BIGINT) AS new_deaths
  FROM current
  WHERE fips IS NOT NULL
  WINDOW w AS (PARTITION BY fips ORDER BY date)
)
