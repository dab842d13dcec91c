-- uses: current, daily
SELECT fips, date, cases, CAST(previous_cases AS BIGINT) AS previous_cases, CAST(previous_cases - cases AS BIGINT) AS "drop"
FROM daily WHERE new_cases < 0
