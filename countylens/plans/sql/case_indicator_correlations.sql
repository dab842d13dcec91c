-- uses: counties, current, month_snapshot
j AS (SELECT c.*, o.cases, o.deaths FROM counties c JOIN october o ON o.fips = c.county_fips),
m0 AS (SELECT ok, CASE WHEN ok THEN cases END AS m_cases, CASE WHEN ok THEN absolute_upward_mobility END AS m_absolute_upward_mobility, CASE WHEN ok THEN interquartile_income_range END AS m_interquartile_income_range, CASE WHEN ok THEN child_income_p25 END AS m_child_income_p25, CASE WHEN ok THEN median_parent_income END AS m_median_parent_income, CASE WHEN ok THEN share_p25_p75 END AS m_share_p25_p75, CASE WHEN ok THEN incarceration_rate END AS m_incarceration_rate, CASE WHEN ok THEN gini END AS m_gini, CASE WHEN ok THEN kids_below_median END AS m_kids_below_median FROM (SELECT *, cases IS NOT NULL AND deaths IS NOT NULL AND absolute_upward_mobility IS NOT NULL AND interquartile_income_range IS NOT NULL AND child_income_p25 IS NOT NULL AND median_parent_income IS NOT NULL AND share_p25_p75 IS NOT NULL AND incarceration_rate IS NOT NULL AND gini IS NOT NULL AND kids_below_median IS NOT NULL AS ok FROM j)),
m1 AS (SELECT ok, CASE WHEN ok THEN deaths END AS m_deaths, CASE WHEN ok THEN absolute_upward_mobility END AS m_absolute_upward_mobility, CASE WHEN ok THEN interquartile_income_range END AS m_interquartile_income_range, CASE WHEN ok THEN child_income_p25 END AS m_child_income_p25, CASE WHEN ok THEN median_parent_income END AS m_median_parent_income, CASE WHEN ok THEN share_p25_p75 END AS m_share_p25_p75, CASE WHEN ok THEN incarceration_rate END AS m_incarceration_rate, CASE WHEN ok THEN gini END AS m_gini, CASE WHEN ok THEN kids_below_median END AS m_kids_below_median FROM (SELECT *, cases IS NOT NULL AND deaths IS NOT NULL AND absolute_upward_mobility IS NOT NULL AND interquartile_income_range IS NOT NULL AND child_income_p25 IS NOT NULL AND median_parent_income IS NOT NULL AND share_p25_p75 IS NOT NULL AND incarceration_rate IS NOT NULL AND gini IS NOT NULL AND kids_below_median IS NOT NULL AS ok FROM j)),
corr AS (
SELECT 'cases' AS target, 'absolute_upward_mobility' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_cases) > 0 AND stddev_samp(m_absolute_upward_mobility) > 0 THEN covar_samp(m_cases, m_absolute_upward_mobility) / (stddev_samp(m_cases) * stddev_samp(m_absolute_upward_mobility)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'cases' AS target, 'interquartile_income_range' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_cases) > 0 AND stddev_samp(m_interquartile_income_range) > 0 THEN covar_samp(m_cases, m_interquartile_income_range) / (stddev_samp(m_cases) * stddev_samp(m_interquartile_income_range)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'cases' AS target, 'child_income_p25' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_cases) > 0 AND stddev_samp(m_child_income_p25) > 0 THEN covar_samp(m_cases, m_child_income_p25) / (stddev_samp(m_cases) * stddev_samp(m_child_income_p25)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'cases' AS target, 'median_parent_income' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_cases) > 0 AND stddev_samp(m_median_parent_income) > 0 THEN covar_samp(m_cases, m_median_parent_income) / (stddev_samp(m_cases) * stddev_samp(m_median_parent_income)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'cases' AS target, 'share_p25_p75' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_cases) > 0 AND stddev_samp(m_share_p25_p75) > 0 THEN covar_samp(m_cases, m_share_p25_p75) / (stddev_samp(m_cases) * stddev_samp(m_share_p25_p75)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'cases' AS target, 'incarceration_rate' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_cases) > 0 AND stddev_samp(m_incarceration_rate) > 0 THEN covar_samp(m_cases, m_incarceration_rate) / (stddev_samp(m_cases) * stddev_samp(m_incarceration_rate)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'cases' AS target, 'gini' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_cases) > 0 AND stddev_samp(m_gini) > 0 THEN covar_samp(m_cases, m_gini) / (stddev_samp(m_cases) * stddev_samp(m_gini)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'cases' AS target, 'kids_below_median' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_cases) > 0 AND stddev_samp(m_kids_below_median) > 0 THEN covar_samp(m_cases, m_kids_below_median) / (stddev_samp(m_cases) * stddev_samp(m_kids_below_median)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'deaths' AS target, 'absolute_upward_mobility' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_deaths) > 0 AND stddev_samp(m_absolute_upward_mobility) > 0 THEN covar_samp(m_deaths, m_absolute_upward_mobility) / (stddev_samp(m_deaths) * stddev_samp(m_absolute_upward_mobility)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'deaths' AS target, 'interquartile_income_range' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_deaths) > 0 AND stddev_samp(m_interquartile_income_range) > 0 THEN covar_samp(m_deaths, m_interquartile_income_range) / (stddev_samp(m_deaths) * stddev_samp(m_interquartile_income_range)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'deaths' AS target, 'child_income_p25' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_deaths) > 0 AND stddev_samp(m_child_income_p25) > 0 THEN covar_samp(m_deaths, m_child_income_p25) / (stddev_samp(m_deaths) * stddev_samp(m_child_income_p25)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'deaths' AS target, 'median_parent_income' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_deaths) > 0 AND stddev_samp(m_median_parent_income) > 0 THEN covar_samp(m_deaths, m_median_parent_income) / (stddev_samp(m_deaths) * stddev_samp(m_median_parent_income)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'deaths' AS target, 'share_p25_p75' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_deaths) > 0 AND stddev_samp(m_share_p25_p75) > 0 THEN covar_samp(m_deaths, m_share_p25_p75) / (stddev_samp(m_deaths) * stddev_samp(m_share_p25_p75)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'deaths' AS target, 'incarceration_rate' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_deaths) > 0 AND stddev_samp(m_incarceration_rate) > 0 THEN covar_samp(m_deaths, m_incarceration_rate) / (stddev_samp(m_deaths) * stddev_samp(m_incarceration_rate)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'deaths' AS target, 'gini' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_deaths) > 0 AND stddev_samp(m_gini) > 0 THEN covar_samp(m_deaths, m_gini) / (stddev_samp(m_deaths) * stddev_samp(m_gini)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'deaths' AS target, 'kids_below_median' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_deaths) > 0 AND stddev_samp(m_kids_below_median) > 0 THEN covar_samp(m_deaths, m_kids_below_median) / (stddev_samp(m_deaths) * stddev_samp(m_kids_below_median)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
)
SELECT target, feature, r, n, rank FROM (SELECT *, CAST(row_number() OVER (PARTITION BY target ORDER BY r DESC NULLS LAST, feature) AS INTEGER) AS rank FROM corr)
