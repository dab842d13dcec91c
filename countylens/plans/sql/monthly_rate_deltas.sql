-- uses: observations
rows AS (
  SELECT o.series_id, o.year, o.month, o.value FROM observations o
  JOIN labor_series s ON s.series_id = o.series_id WHERE s.measure_code = 3 AND o.month IS NOT NULL
)
SELECT r.series_id, r.year, r.month, r.value, round(r.value - p.value, 6) AS delta
FROM rows r LEFT JOIN rows p ON p.series_id = r.series_id AND p.year * 12 + p.month = r.year * 12 + r.month - 1
