-- uses: counties, place_keys, centroids, observations, area_changes, shock, current, month_snapshot, mask, sprawl
SELECT c.county_fips, c.county_name, c.state, c.state_abbr,
       c.absolute_upward_mobility, c.interquartile_income_range, c.child_income_p25, c.median_parent_income,
       c.share_p25_p75, c.incarceration_rate, c.gini, c.kids_below_median,
       s.rate_before, s.rate_after, s.change, s.latitude, s.longitude,
       o.date AS oct_date, o.cases AS oct_cases, o.deaths AS oct_deaths, m.mask_score, p.composite_index
FROM counties c
LEFT JOIN shock s ON s.county_fips = c.county_fips
LEFT JOIN october o ON o.fips = c.county_fips
LEFT JOIN mask m ON m.county_fips = c.county_fips
LEFT JOIN sprawl p ON p.county_fips = c.county_fips
