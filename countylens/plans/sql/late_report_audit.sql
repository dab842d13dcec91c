-- uses: 
rows AS (
  SELECT DISTINCT date, county, state, fips, cases, deaths, reported_at FROM case_reports
), lagged AS (
  SELECT state, CAST(date_trunc('month', date) AS DATE) AS month,
         date_diff('day', date, CAST(timezone('UTC', reported_at) AS DATE)) AS lag_days
  FROM rows
)
SELECT state, month, CAST(count(*) AS BIGINT) AS n_rows, CAST(count(*) FILTER (WHERE lag_days > 1) AS BIGINT) AS n_late,
       count(*) FILTER (WHERE lag_days > 1) / count(*) AS share_late, CAST(max(lag_days) AS INTEGER) AS max_lag_days
FROM lagged GROUP BY 1, 2
