-- uses: counties, place_keys, centroids, observations, area_changes, shock, current, daily
labels AS (SELECT county_fips AS fips, CASE WHEN change <= 10 THEN 0 ELSE 1 END AS label FROM shock WHERE change IS NOT NULL),
sizes AS (SELECT label, count(*) AS counties FROM labels GROUP BY 1)
SELECT l.label, CAST(date_trunc('month', d.date) AS DATE) AS month, CAST(max(z.counties) AS BIGINT) AS counties,
       CAST(count(DISTINCT d.fips) AS BIGINT) AS reporting_counties,
       CAST(sum(d.new_cases) AS BIGINT) AS new_cases, CAST(coalesce(sum(d.new_deaths), 0) AS BIGINT) AS new_deaths
FROM daily d JOIN labels l ON l.fips = d.fips JOIN sizes z ON z.label = l.label
GROUP BY 1, 2
