timely AS (
  SELECT fips, date, cases FROM case_reports
  WHERE fips IS NOT NULL AND epoch_us(reported_at) - epoch_us(date::TIMESTAMP) BETWEEN 0 AND 336 * 3600000000
),
weeks AS (
  SELECT fips, date_trunc('week', date)::DATE AS week_start, max(cases) AS total FROM timely GROUP BY ALL
)
SELECT w.fips, w.week_start, w.total - b.total AS new_cases, b.total - a.total AS previous_new_cases
FROM weeks w
JOIN weeks b ON b.fips = w.fips AND b.week_start = w.week_start - 7
JOIN weeks a ON a.fips = w.fips AND a.week_start = w.week_start - 14
WHERE w.total - b.total >= 20 AND w.total - b.total >= 2 * (b.total - a.total)
  AND (SELECT max(date) FROM timely) >= w.week_start + 21
