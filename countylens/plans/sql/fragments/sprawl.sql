sprawl AS (
  SELECT county_fips, density_factor, mix_factor, centering_factor, street_factor, composite_index, population_2010 FROM (
    SELECT CAST(regexp_replace(county_fips, '^\s+|\s+$', '', 'g') AS BIGINT) AS county_fips,
           density_factor, mix_factor, centering_factor, street_factor,
           CASE WHEN regexp_matches(regexp_replace(composite_index_2010, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(regexp_replace(composite_index_2010, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS composite_index,
           population_2010,
           row_number() OVER (PARTITION BY CAST(regexp_replace(county_fips, '^\s+|\s+$', '', 'g') AS BIGINT) ORDER BY county_fips) AS rn
    FROM sprawl_indices
    WHERE regexp_matches(regexp_replace(county_fips, '^\s+|\s+$', '', 'g'), '^[0-9]+$'))
  WHERE rn = 1
)
