-- uses: counties, place_keys, centroids, observations, area_changes, shock
located AS (
  SELECT county_fips, change, latitude, longitude FROM shock
  WHERE change IS NOT NULL AND NOT isnan(change) AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
pairs AS (
  SELECT a.county_fips, b.county_fips AS neighbour, b.change,
         2 * 6371.0 * asin(least(1.0, sqrt(sin(radians(b.latitude - a.latitude) / 2) ** 2
           + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(b.longitude - a.longitude) / 2) ** 2))) AS km
  FROM located a JOIN located b ON a.county_fips <> b.county_fips),
nearest AS (
  SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY county_fips ORDER BY km, neighbour) <= 5),
around AS (
  SELECT county_fips, CAST(count(*) AS INTEGER) AS neighbours, max(km) AS farthest_km, avg(change) AS neighbour_change
  FROM nearest GROUP BY 1)
SELECT l.county_fips, l.change, coalesce(neighbours, 0) AS neighbours, farthest_km, neighbour_change,
       round(l.change - neighbour_change, 6) AS difference
FROM located l LEFT JOIN around USING (county_fips)
