-- uses: current, month_snapshot
SELECT fips, date, cases, deaths FROM october
