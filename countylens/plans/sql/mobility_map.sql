-- uses: counties, place_keys, centroids, observations, area_changes, shock
pts AS (
  SELECT county_fips, longitude, latitude, absolute_upward_mobility AS value FROM shock
  WHERE absolute_upward_mobility IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL AND longitude >= -135 AND latitude >= 22
), rgb AS (
  SELECT *,
         CASE WHEN value <= 35 THEN 255.0 WHEN value <= 42.5 THEN 255.0 WHEN value <= 50 THEN 255.0 - (value - 42.5) / 7.5 * 255.0 ELSE 0.0 END AS r,
         0.0 AS g,
         CASE WHEN value <= 35 THEN 0.0 WHEN value <= 42.5 THEN (value - 35) / 7.5 * 255.0 ELSE 255.0 END AS b
  FROM pts
)
SELECT county_fips, longitude, latitude, value,
       '#' || upper(printf('%02x%02x%02x', CAST(floor(r + 0.5) AS INTEGER), CAST(floor(g + 0.5) AS INTEGER), CAST(floor(b + 0.5) AS INTEGER))) AS color
FROM rgb
