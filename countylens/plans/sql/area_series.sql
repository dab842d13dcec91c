-- uses: 
areas AS (SELECT DISTINCT area_code, regexp_replace(area_text, '^\s+|\s+$', '', 'g') AS area_text FROM labor_areas WHERE area_type_code = 'F')
SELECT s.series_id, s.area_code, a.area_text, s.measure_code FROM labor_series s JOIN areas a ON a.area_code = s.area_code
