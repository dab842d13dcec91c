shock AS (
  SELECT c.county_fips, c.county_name, c.state, c.state_abbr, k.area_code,
         c.absolute_upward_mobility, c.interquartile_income_range, c.child_income_p25, c.median_parent_income,
         c.share_p25_p75, c.incarceration_rate, c.gini, c.kids_below_median,
         p.latitude, p.longitude, r.rate_before, r.rate_after, r.change
  FROM counties c
  JOIN place_keys k ON k.county_fips = c.county_fips AND k.area_code IS NOT NULL
  JOIN centroids p ON p.county_key = lower(upper(c.county_name)) AND p.state_abbr = c.state_abbr
  JOIN area_changes r ON r.area_code = k.area_code AND r.area_type_code = 'F'
)
