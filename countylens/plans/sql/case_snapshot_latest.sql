-- uses: current
SELECT fips, state, county, date, cases, deaths FROM current
WHERE fips IS NOT NULL AND date = (SELECT max(date) FROM case_reports)
