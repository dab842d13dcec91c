-- uses: current, daily, counties
ranked AS (
  SELECT county_fips AS fips,
         CAST(floor(4 * (row_number() OVER (ORDER BY interquartile_income_range, county_fips) - 1) / count(*) OVER ()) + 1 AS INTEGER) AS quartile
  FROM counties WHERE interquartile_income_range IS NOT NULL AND NOT isnan(interquartile_income_range)
), sizes AS (SELECT quartile, count(*) AS counties FROM ranked GROUP BY 1)
SELECT r.quartile, CAST(date_trunc('week', d.date) AS DATE) AS week_start, CAST(max(z.counties) AS BIGINT) AS counties,
       CAST(count(DISTINCT d.fips) AS BIGINT) AS reporting_counties, CAST(sum(d.new_cases) AS BIGINT) AS new_cases
FROM daily d JOIN ranked r ON r.fips = d.fips JOIN sizes z ON z.quartile = r.quartile
GROUP BY 1, 2
