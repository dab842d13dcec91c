-- uses: observations, area_changes, panel
SELECT area_code, CAST(arg_max(month, rate * 100 - month / 100.0) AS INTEGER) AS peak_month, max(rate) AS peak_rate, CAST(count(*) AS BIGINT) AS n_months
FROM (SELECT area_code, month, rate FROM panel WHERE area_type_code = 'F' AND year = 2020 AND rate IS NOT NULL)
GROUP BY 1
