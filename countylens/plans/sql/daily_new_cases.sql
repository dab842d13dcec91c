-- uses: current, daily
SELECT fips, date, cases, new_cases, new_deaths FROM daily
