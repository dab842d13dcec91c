county_areas AS (
  SELECT lower(upper(regexp_replace(area_text, '^\s+|\s+$', '', 'g'))) AS k, min(area_code) AS area_code
  FROM labor_areas WHERE area_type_code = 'F' GROUP BY 1
),
place_keys AS (
  SELECT c.county_fips, c.place_key, a.area_code
  FROM (
    SELECT county_fips,
           CASE WHEN county_name LIKE '% Borough' OR county_name LIKE '% Census Area' THEN county_name || ', ' || state_abbr
                WHEN state_abbr = 'LA' THEN county_name || ' Parish, ' || state_abbr
                ELSE county_name || ' County, ' || state_abbr END AS place_key
    FROM counties WHERE county_name IS NOT NULL) c
  LEFT JOIN county_areas a ON lower(upper(c.place_key)) = a.k
)
