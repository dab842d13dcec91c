-- uses: counties, place_keys, centroids
base AS (
  SELECT c.county_fips, c.county_name, c.state_abbr, k.place_key, k.area_code,
         EXISTS (SELECT 1 FROM centroids p WHERE p.county_key = lower(upper(c.county_name)) AND p.state_abbr = c.state_abbr) AS has_points
  FROM counties c LEFT JOIN place_keys k ON k.county_fips = c.county_fips
)
SELECT county_fips, 'no_name' AS reason, state_abbr, place_key FROM base WHERE county_name IS NULL
UNION ALL
SELECT county_fips, 'no_area', state_abbr, place_key FROM base WHERE county_name IS NOT NULL AND area_code IS NULL
UNION ALL
SELECT county_fips, 'no_points', state_abbr, place_key FROM base WHERE county_name IS NOT NULL AND NOT has_points
