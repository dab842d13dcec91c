-- uses: counties, place_keys, centroids, observations, area_changes, shock, current, month_snapshot
j AS (SELECT s.county_fips, s.change, o.cases, o.deaths FROM shock s JOIN october o ON o.fips = s.county_fips WHERE s.change IS NOT NULL AND NOT isnan(s.change))
SELECT 'cases' AS measure, CAST(count(cases) AS BIGINT) AS n, CASE WHEN count(cases) >= 2 AND stddev_samp(CASE WHEN cases IS NOT NULL THEN change END) > 0 AND stddev_samp(cases) > 0 THEN covar_samp(CASE WHEN cases IS NOT NULL THEN change END, cases) / (stddev_samp(CASE WHEN cases IS NOT NULL THEN change END) * stddev_samp(cases)) END AS r FROM j
UNION ALL
SELECT 'deaths' AS measure, CAST(count(deaths) AS BIGINT) AS n, CASE WHEN count(deaths) >= 2 AND stddev_samp(CASE WHEN deaths IS NOT NULL THEN change END) > 0 AND stddev_samp(deaths) > 0 THEN covar_samp(CASE WHEN deaths IS NOT NULL THEN change END, deaths) / (stddev_samp(CASE WHEN deaths IS NOT NULL THEN change END) * stddev_samp(deaths)) END AS r FROM j
