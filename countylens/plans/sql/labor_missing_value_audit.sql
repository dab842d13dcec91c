-- uses: observations
SELECT o.year, s.measure_code, CAST(count(*) AS BIGINT) AS n_obs,
       CAST(count(*) FILTER (WHERE o.value IS NULL) AS BIGINT) AS n_missing,
       CAST(count(*) FILTER (WHERE o.preliminary) AS BIGINT) AS n_preliminary
FROM observations o JOIN labor_series s ON s.series_id = o.series_id GROUP BY 1, 2
