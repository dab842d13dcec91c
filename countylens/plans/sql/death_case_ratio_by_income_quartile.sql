-- uses: current, counties
ranked AS (
  SELECT county_fips AS fips,
         CAST(floor(4 * (row_number() OVER (ORDER BY interquartile_income_range, county_fips) - 1) / count(*) OVER ()) + 1 AS INTEGER) AS quartile
  FROM counties WHERE interquartile_income_range IS NOT NULL AND NOT isnan(interquartile_income_range)
), sizes AS (SELECT quartile, count(*) AS counties FROM ranked GROUP BY 1),
latest AS (
  SELECT fips, month, cases, deaths FROM (
    SELECT fips, CAST(date_trunc('month', date) AS DATE) AS month, cases, deaths,
           row_number() OVER (PARTITION BY fips, date_trunc('month', date) ORDER BY date DESC) AS rn
    FROM current WHERE fips IS NOT NULL)
  WHERE rn = 1
), grouped AS (
  SELECT r.quartile, l.month, max(z.counties) AS counties, count(*) AS reporting_counties,
         count(*) FILTER (WHERE l.cases IS NOT NULL AND l.deaths IS NOT NULL) AS counties_with_deaths,
         coalesce(sum(l.cases) FILTER (WHERE l.cases IS NOT NULL AND l.deaths IS NOT NULL), 0) AS cases,
         coalesce(sum(l.deaths) FILTER (WHERE l.cases IS NOT NULL AND l.deaths IS NOT NULL), 0) AS deaths
  FROM latest l JOIN ranked r ON r.fips = l.fips JOIN sizes z ON z.quartile = r.quartile
  GROUP BY 1, 2
)
SELECT quartile, month, CAST(counties AS BIGINT) AS counties, CAST(reporting_counties AS BIGINT) AS reporting_counties,
       CAST(counties_with_deaths AS BIGINT) AS counties_with_deaths, CAST(cases AS BIGINT) AS cases,
       CAST(deaths AS BIGINT) AS deaths,
       CASE WHEN cases = 0 THEN NULL ELSE CAST(deaths AS DOUBLE) / CAST(cases AS DOUBLE) END AS death_case_ratio
FROM grouped
