area_catalog AS (
  SELECT DISTINCT area_code, area_type_code, regexp_replace(area_text, '^\s+|\s+$', '', 'g') AS area_text FROM labor_areas
),
area_changes AS (
  SELECT a.area_code, a.area_type_code, a.area_text, b.value AS rate_before, f.value AS rate_after,
         round(f.value - b.value, 6) AS change
  FROM labor_series s
  JOIN area_catalog a ON s.area_code = a.area_code
  JOIN observations b ON b.series_id = s.series_id AND b.year = 2020 AND b.period = 'M03'
  JOIN observations f ON f.series_id = s.series_id AND f.year = 2020 AND f.period = 'M04'
  WHERE s.measure_code = 3
)
