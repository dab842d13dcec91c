panel AS (
  SELECT a.area_code, a.area_type_code, a.area_text, o.year, o.month,
         max(CASE WHEN s.measure_code = 3 THEN o.value END) AS rate,
         max(CASE WHEN s.measure_code = 4 THEN o.value END) AS unemployed,
         max(CASE WHEN s.measure_code = 5 THEN o.value END) AS employed,
         max(CASE WHEN s.measure_code = 6 THEN o.value END) AS labor_force,
         bool_or(s.measure_code = 3) AS has_rate
  FROM observations o
  JOIN labor_series s ON s.series_id = o.series_id AND s.measure_code IN (3, 4, 5, 6)
  JOIN area_catalog a ON a.area_code = s.area_code
  WHERE o.month IS NOT NULL
  GROUP BY 1, 2, 3, 4, 5
)
