-- uses: current
placed AS (
  SELECT state, date,
         CASE WHEN lag(date) OVER w IS NULL THEN cases ELSE cases - lag(cases) OVER w END AS new_cases,
         CASE WHEN lag(date) OVER w IS NULL THEN deaths ELSE deaths - lag(deaths) OVER w END AS new_deaths
  FROM current
  WINDOW w AS (PARTITION BY fips, CASE WHEN fips IS NULL THEN state END ORDER BY date)
)
SELECT state, CAST(date_trunc('week', date) AS DATE) AS week_start,
       CAST(sum(new_cases) AS BIGINT) AS new_cases, CAST(sum(new_deaths) AS BIGINT) AS new_deaths
FROM placed GROUP BY 1, 2
