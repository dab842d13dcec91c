state_keys AS (
  SELECT lower(upper(regexp_replace(state_name, '^\s+|\s+$', '', 'g'))) AS k, state_name, state_abbr
  FROM state_codes
),
counties AS (
  SELECT DISTINCT o.county_fips,
         regexp_replace(o.county_name, '^\s+|\s+$', '', 'g') AS county_name,
         s.state_name AS state, s.state_abbr, o.state_fips, o.county,
         o.absolute_upward_mobility, o.interquartile_income_range, o.child_income_p25, o.median_parent_income,
         o.share_p25_p75, o.incarceration_rate, o.gini, o.kids_below_median
  FROM county_outcomes o
  JOIN state_keys s ON lower(upper(regexp_replace(o.state, '^\s+|\s+$', '', 'g'))) = s.k
)
