-- uses: counties, place_keys, observations, area_changes, panel
banded AS (
  SELECT c.county_fips, k.area_code,
         CASE WHEN c.absolute_upward_mobility < 35 THEN 'below_35'
              WHEN c.absolute_upward_mobility < 42.5 THEN '35_to_42.5'
              WHEN c.absolute_upward_mobility < 50 THEN '42.5_to_50'
              ELSE '50_plus' END AS band
  FROM counties c JOIN place_keys k ON k.county_fips = c.county_fips AND k.area_code IS NOT NULL
  WHERE c.absolute_upward_mobility IS NOT NULL AND NOT isnan(c.absolute_upward_mobility)
)
SELECT b.band, p.year, p.month, CAST(count(p.rate) AS BIGINT) AS counties, avg(p.rate) AS mean_rate
FROM banded b JOIN panel p ON p.area_code = b.area_code AND p.area_type_code = 'F'
GROUP BY 1, 2, 3
