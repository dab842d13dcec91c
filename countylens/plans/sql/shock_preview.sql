-- uses: counties, place_keys, centroids, observations, area_changes, shock
SELECT county_fips, county_name, state_abbr, rate_before, rate_after, change FROM shock ORDER BY county_fips LIMIT 20
