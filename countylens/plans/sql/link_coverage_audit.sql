-- uses: counties, place_keys, centroids, observations, area_changes, shock
SELECT c.state_abbr, CAST(count(*) AS BIGINT) AS n_counties,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM place_keys k WHERE k.county_fips = c.county_fips AND k.area_code IS NOT NULL)) AS BIGINT) AS n_area,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM centroids p WHERE p.county_key = lower(upper(c.county_name)) AND p.state_abbr = c.state_abbr)) AS BIGINT) AS n_points,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM shock s WHERE s.county_fips = c.county_fips)) AS BIGINT) AS n_shock,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM case_reports r WHERE r.fips = c.county_fips)) AS BIGINT) AS n_cases,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM mask_survey m WHERE regexp_matches(regexp_replace(m.county_fips, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
       AND TRY_CAST(regexp_replace(m.county_fips, '^\s+|\s+$', '', 'g') AS BIGINT) = c.county_fips)) AS BIGINT) AS n_mask,
  CAST(count(*) FILTER (WHERE EXISTS (SELECT 1 FROM sprawl_indices m WHERE regexp_matches(regexp_replace(m.county_fips, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
       AND TRY_CAST(regexp_replace(m.county_fips, '^\s+|\s+$', '', 'g') AS BIGINT) = c.county_fips)) AS BIGINT) AS n_sprawl
FROM counties c GROUP BY 1
