-- uses: current
snap AS (SELECT * FROM current WHERE fips IS NOT NULL AND date = (SELECT max(date) FROM case_reports))
SELECT state, CAST(rank AS INTEGER) AS rank, fips, county, cases FROM (
  SELECT *, row_number() OVER (PARTITION BY state ORDER BY cases DESC, fips) AS rank FROM snap)
WHERE rank <= 10
