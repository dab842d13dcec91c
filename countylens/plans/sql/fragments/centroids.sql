centroids AS (
  SELECT lower(upper(regexp_replace(county, '^\s+|\s+$', '', 'g'))) AS county_key, state AS state_abbr,
         CAST(count(*) AS BIGINT) AS n_points,
         CAST(count(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS BIGINT) AS n_located,
         avg(latitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS latitude,
         avg(longitude) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL) AS longitude
  FROM geocodes WHERE county IS NOT NULL GROUP BY 1, 2
)
