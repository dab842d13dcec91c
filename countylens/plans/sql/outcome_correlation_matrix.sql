-- uses: 
u AS (SELECT DISTINCT county_fips, absolute_upward_mobility, interquartile_income_range, child_income_p25, median_parent_income, share_p25_p75, incarceration_rate, gini, kids_below_median FROM county_outcomes),
m0 AS (SELECT ok, CASE WHEN ok THEN absolute_upward_mobility END AS m_absolute_upward_mobility, CASE WHEN ok THEN interquartile_income_range END AS m_interquartile_income_range, CASE WHEN ok THEN child_income_p25 END AS m_child_income_p25, CASE WHEN ok THEN median_parent_income END AS m_median_parent_income, CASE WHEN ok THEN share_p25_p75 END AS m_share_p25_p75, CASE WHEN ok THEN incarceration_rate END AS m_incarceration_rate, CASE WHEN ok THEN gini END AS m_gini, CASE WHEN ok THEN kids_below_median END AS m_kids_below_median FROM (SELECT *, absolute_upward_mobility IS NOT NULL AND NOT isnan(absolute_upward_mobility) AND interquartile_income_range IS NOT NULL AND NOT isnan(interquartile_income_range) AND child_income_p25 IS NOT NULL AND NOT isnan(child_income_p25) AND median_parent_income IS NOT NULL AND NOT isnan(median_parent_income) AND share_p25_p75 IS NOT NULL AND NOT isnan(share_p25_p75) AND incarceration_rate IS NOT NULL AND NOT isnan(incarceration_rate) AND gini IS NOT NULL AND NOT isnan(gini) AND kids_below_median IS NOT NULL AND NOT isnan(kids_below_median) AS ok FROM u)),
m1 AS (SELECT ok, CASE WHEN ok THEN interquartile_income_range END AS m_interquartile_income_range, CASE WHEN ok THEN absolute_upward_mobility END AS m_absolute_upward_mobility, CASE WHEN ok THEN child_income_p25 END AS m_child_income_p25, CASE WHEN ok THEN median_parent_income END AS m_median_parent_income, CASE WHEN ok THEN share_p25_p75 END AS m_share_p25_p75, CASE WHEN ok THEN incarceration_rate END AS m_incarceration_rate, CASE WHEN ok THEN gini END AS m_gini, CASE WHEN ok THEN kids_below_median END AS m_kids_below_median FROM (SELECT *, absolute_upward_mobility IS NOT NULL AND NOT isnan(absolute_upward_mobility) AND interquartile_income_range IS NOT NULL AND NOT isnan(interquartile_income_range) AND child_income_p25 IS NOT NULL AND NOT isnan(child_income_p25) AND median_parent_income IS NOT NULL AND NOT isnan(median_parent_income) AND share_p25_p75 IS NOT NULL AND NOT isnan(share_p25_p75) AND incarceration_rate IS NOT NULL AND NOT isnan(incarceration_rate) AND gini IS NOT NULL AND NOT isnan(gini) AND kids_below_median IS NOT NULL AND NOT isnan(kids_below_median) AS ok FROM u)),
m2 AS (SELECT ok, CASE WHEN ok THEN child_income_p25 END AS m_child_income_p25, CASE WHEN ok THEN absolute_upward_mobility END AS m_absolute_upward_mobility, CASE WHEN ok THEN interquartile_income_range END AS m_interquartile_income_range, CASE WHEN ok THEN median_parent_income END AS m_median_parent_income, CASE WHEN ok THEN share_p25_p75 END AS m_share_p25_p75, CASE WHEN ok THEN incarceration_rate END AS m_incarceration_rate, CASE WHEN ok THEN gini END AS m_gini, CASE WHEN ok THEN kids_below_median END AS m_kids_below_median FROM (SELECT *, absolute_upward_mobility IS NOT NULL AND NOT isnan(absolute_upward_mobility) AND interquartile_income_range IS NOT NULL AND NOT isnan(interquartile_income_range) AND child_income_p25 IS NOT NULL AND NOT isnan(child_income_p25) AND median_parent_income IS NOT NULL AND NOT isnan(median_parent_income) AND share_p25_p75 IS NOT NULL AND NOT isnan(share_p25_p75) AND incarceration_rate IS NOT NULL AND NOT isnan(incarceration_rate) AND gini IS NOT NULL AND NOT isnan(gini) AND kids_below_median IS NOT NULL AND NOT isnan(kids_below_median) AS ok FROM u)),
m3 AS (SELECT ok, CASE WHEN ok THEN median_parent_income END AS m_median_parent_income, CASE WHEN ok THEN absolute_upward_mobility END AS m_absolute_upward_mobility, CASE WHEN ok THEN interquartile_income_range END AS m_interquartile_income_range, CASE WHEN ok THEN child_income_p25 END AS m_child_income_p25, CASE WHEN ok THEN share_p25_p75 END AS m_share_p25_p75, CASE WHEN ok THEN incarceration_rate END AS m_incarceration_rate, CASE WHEN ok THEN gini END AS m_gini, CASE WHEN ok THEN kids_below_median END AS m_kids_below_median FROM (SELECT *, absolute_upward_mobility IS NOT NULL AND NOT isnan(absolute_upward_mobility) AND interquartile_income_range IS NOT NULL AND NOT isnan(interquartile_income_range) AND child_income_p25 IS NOT NULL AND NOT isnan(child_income_p25) AND median_parent_income IS NOT NULL AND NOT isnan(median_parent_income) AND share_p25_p75 IS NOT NULL AND NOT isnan(share_p25_p75) AND incarceration_rate IS NOT NULL AND NOT isnan(incarceration_rate) AND gini IS NOT NULL AND NOT isnan(gini) AND kids_below_median IS NOT NULL AND NOT isnan(kids_below_median) AS ok FROM u)),
m4 AS (SELECT ok, CASE WHEN ok THEN share_p25_p75 END AS m_share_p25_p75, CASE WHEN ok THEN absolute_upward_mobility END AS m_absolute_upward_mobility, CASE WHEN ok THEN interquartile_income_range END AS m_interquartile_income_range, CASE WHEN ok THEN child_income_p25 END AS m_child_income_p25, CASE WHEN ok THEN median_parent_income END AS m_median_parent_income, CASE WHEN ok THEN incarceration_rate END AS m_incarceration_rate, CASE WHEN ok THEN gini END AS m_gini, CASE WHEN ok THEN kids_below_median END AS m_kids_below_median FROM (SELECT *, absolute_upward_mobility IS NOT NULL AND NOT isnan(absolute_upward_mobility) AND interquartile_income_range IS NOT NULL AND NOT isnan(interquartile_income_range) AND child_income_p25 IS NOT NULL AND NOT isnan(child_income_p25) AND median_parent_income IS NOT NULL AND NOT isnan(median_parent_income) AND share_p25_p75 IS NOT NULL AND NOT isnan(share_p25_p75) AND incarceration_rate IS NOT NULL AND NOT isnan(incarceration_rate) AND gini IS NOT NULL AND NOT isnan(gini) AND kids_below_median IS NOT NULL AND NOT isnan(kids_below_median) AS ok FROM u)),
m5 AS (SELECT ok, CASE WHEN ok THEN incarceration_rate END AS m_incarceration_rate, CASE WHEN ok THEN absolute_upward_mobility END AS m_absolute_upward_mobility, CASE WHEN ok THEN interquartile_income_range END AS m_interquartile_income_range, CASE WHEN ok THEN child_income_p25 END AS m_child_income_p25, CASE WHEN ok THEN median_parent_income END AS m_median_parent_income, CASE WHEN ok THEN share_p25_p75 END AS m_share_p25_p75, CASE WHEN ok THEN gini END AS m_gini, CASE WHEN ok THEN kids_below_median END AS m_kids_below_median FROM (SELECT *, absolute_upward_mobility IS NOT NULL AND NOT isnan(absolute_upward_mobility) AND interquartile_income_range IS NOT NULL AND NOT isnan(interquartile_income_range) AND child_income_p25 IS NOT NULL AND NOT isnan(child_income_p25) AND median_parent_income IS NOT NULL AND NOT isnan(median_parent_income) AND share_p25_p75 IS NOT NULL AND NOT isnan(share_p25_p75) AND incarceration_rate IS NOT NULL AND NOT isnan(incarceration_rate) AND gini IS NOT NULL AND NOT isnan(gini) AND kids_below_median IS NOT NULL AND NOT isnan(kids_below_median) AS ok FROM u)),
m6 AS (SELECT ok, CASE WHEN ok THEN gini END AS m_gini, CASE WHEN ok THEN absolute_upward_mobility END AS m_absolute_upward_mobility, CASE WHEN ok THEN interquartile_income_range END AS m_interquartile_income_range, CASE WHEN ok THEN child_income_p25 END AS m_child_income_p25, CASE WHEN ok THEN median_parent_income END AS m_median_parent_income, CASE WHEN ok THEN share_p25_p75 END AS m_share_p25_p75, CASE WHEN ok THEN incarceration_rate END AS m_incarceration_rate, CASE WHEN ok THEN kids_below_median END AS m_kids_below_median FROM (SELECT *, absolute_upward_mobility IS NOT NULL AND NOT isnan(absolute_upward_mobility) AND interquartile_income_range IS NOT NULL AND NOT isnan(interquartile_income_range) AND child_income_p25 IS NOT NULL AND NOT isnan(child_income_p25) AND median_parent_income IS NOT NULL AND NOT isnan(median_parent_income) AND share_p25_p75 IS NOT NULL AND NOT isnan(share_p25_p75) AND incarceration_rate IS NOT NULL AND NOT isnan(incarceration_rate) AND gini IS NOT NULL AND NOT isnan(gini) AND kids_below_median IS NOT NULL AND NOT isnan(kids_below_median) AS ok FROM u)),
m7 AS (SELECT ok, CASE WHEN ok THEN kids_below_median END AS m_kids_below_median, CASE WHEN ok THEN absolute_upward_mobility END AS m_absolute_upward_mobility, CASE WHEN ok THEN interquartile_income_range END AS m_interquartile_income_range, CASE WHEN ok THEN child_income_p25 END AS m_child_income_p25, CASE WHEN ok THEN median_parent_income END AS m_median_parent_income, CASE WHEN ok THEN share_p25_p75 END AS m_share_p25_p75, CASE WHEN ok THEN incarceration_rate END AS m_incarceration_rate, CASE WHEN ok THEN gini END AS m_gini FROM (SELECT *, absolute_upward_mobility IS NOT NULL AND NOT isnan(absolute_upward_mobility) AND interquartile_income_range IS NOT NULL AND NOT isnan(interquartile_income_range) AND child_income_p25 IS NOT NULL AND NOT isnan(child_income_p25) AND median_parent_income IS NOT NULL AND NOT isnan(median_parent_income) AND share_p25_p75 IS NOT NULL AND NOT isnan(share_p25_p75) AND incarceration_rate IS NOT NULL AND NOT isnan(incarceration_rate) AND gini IS NOT NULL AND NOT isnan(gini) AND kids_below_median IS NOT NULL AND NOT isnan(kids_below_median) AS ok FROM u)),
corr AS (
SELECT 'absolute_upward_mobility' AS target, 'absolute_upward_mobility' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_absolute_upward_mobility) > 0 AND stddev_samp(m_absolute_upward_mobility) > 0 THEN covar_samp(m_absolute_upward_mobility, m_absolute_upward_mobility) / (stddev_samp(m_absolute_upward_mobility) * stddev_samp(m_absolute_upward_mobility)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'absolute_upward_mobility' AS target, 'interquartile_income_range' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_absolute_upward_mobility) > 0 AND stddev_samp(m_interquartile_income_range) > 0 THEN covar_samp(m_absolute_upward_mobility, m_interquartile_income_range) / (stddev_samp(m_absolute_upward_mobility) * stddev_samp(m_interquartile_income_range)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'absolute_upward_mobility' AS target, 'child_income_p25' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_absolute_upward_mobility) > 0 AND stddev_samp(m_child_income_p25) > 0 THEN covar_samp(m_absolute_upward_mobility, m_child_income_p25) / (stddev_samp(m_absolute_upward_mobility) * stddev_samp(m_child_income_p25)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'absolute_upward_mobility' AS target, 'median_parent_income' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_absolute_upward_mobility) > 0 AND stddev_samp(m_median_parent_income) > 0 THEN covar_samp(m_absolute_upward_mobility, m_median_parent_income) / (stddev_samp(m_absolute_upward_mobility) * stddev_samp(m_median_parent_income)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'absolute_upward_mobility' AS target, 'share_p25_p75' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_absolute_upward_mobility) > 0 AND stddev_samp(m_share_p25_p75) > 0 THEN covar_samp(m_absolute_upward_mobility, m_share_p25_p75) / (stddev_samp(m_absolute_upward_mobility) * stddev_samp(m_share_p25_p75)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'absolute_upward_mobility' AS target, 'incarceration_rate' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_absolute_upward_mobility) > 0 AND stddev_samp(m_incarceration_rate) > 0 THEN covar_samp(m_absolute_upward_mobility, m_incarceration_rate) / (stddev_samp(m_absolute_upward_mobility) * stddev_samp(m_incarceration_rate)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'absolute_upward_mobility' AS target, 'gini' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_absolute_upward_mobility) > 0 AND stddev_samp(m_gini) > 0 THEN covar_samp(m_absolute_upward_mobility, m_gini) / (stddev_samp(m_absolute_upward_mobility) * stddev_samp(m_gini)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'absolute_upward_mobility' AS target, 'kids_below_median' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_absolute_upward_mobility) > 0 AND stddev_samp(m_kids_below_median) > 0 THEN covar_samp(m_absolute_upward_mobility, m_kids_below_median) / (stddev_samp(m_absolute_upward_mobility) * stddev_samp(m_kids_below_median)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'interquartile_income_range' AS target, 'absolute_upward_mobility' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_interquartile_income_range) > 0 AND stddev_samp(m_absolute_upward_mobility) > 0 THEN covar_samp(m_interquartile_income_range, m_absolute_upward_mobility) / (stddev_samp(m_interquartile_income_range) * stddev_samp(m_absolute_upward_mobility)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'interquartile_income_range' AS target, 'interquartile_income_range' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_interquartile_income_range) > 0 AND stddev_samp(m_interquartile_income_range) > 0 THEN covar_samp(m_interquartile_income_range, m_interquartile_income_range) / (stddev_samp(m_interquartile_income_range) * stddev_samp(m_interquartile_income_range)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'interquartile_income_range' AS target, 'child_income_p25' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_interquartile_income_range) > 0 AND stddev_samp(m_child_income_p25) > 0 THEN covar_samp(m_interquartile_income_range, m_child_income_p25) / (stddev_samp(m_interquartile_income_range) * stddev_samp(m_child_income_p25)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'interquartile_income_range' AS target, 'median_parent_income' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_interquartile_income_range) > 0 AND stddev_samp(m_median_parent_income) > 0 THEN covar_samp(m_interquartile_income_range, m_median_parent_income) / (stddev_samp(m_interquartile_income_range) * stddev_samp(m_median_parent_income)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'interquartile_income_range' AS target, 'share_p25_p75' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_interquartile_income_range) > 0 AND stddev_samp(m_share_p25_p75) > 0 THEN covar_samp(m_interquartile_income_range, m_share_p25_p75) / (stddev_samp(m_interquartile_income_range) * stddev_samp(m_share_p25_p75)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'interquartile_income_range' AS target, 'incarceration_rate' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_interquartile_income_range) > 0 AND stddev_samp(m_incarceration_rate) > 0 THEN covar_samp(m_interquartile_income_range, m_incarceration_rate) / (stddev_samp(m_interquartile_income_range) * stddev_samp(m_incarceration_rate)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'interquartile_income_range' AS target, 'gini' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_interquartile_income_range) > 0 AND stddev_samp(m_gini) > 0 THEN covar_samp(m_interquartile_income_range, m_gini) / (stddev_samp(m_interquartile_income_range) * stddev_samp(m_gini)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'interquartile_income_range' AS target, 'kids_below_median' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_interquartile_income_range) > 0 AND stddev_samp(m_kids_below_median) > 0 THEN covar_samp(m_interquartile_income_range, m_kids_below_median) / (stddev_samp(m_interquartile_income_range) * stddev_samp(m_kids_below_median)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'child_income_p25' AS target, 'absolute_upward_mobility' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_child_income_p25) > 0 AND stddev_samp(m_absolute_upward_mobility) > 0 THEN covar_samp(m_child_income_p25, m_absolute_upward_mobility) / (stddev_samp(m_child_income_p25) * stddev_samp(m_absolute_upward_mobility)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m2
UNION ALL
SELECT 'child_income_p25' AS target, 'interquartile_income_range' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_child_income_p25) > 0 AND stddev_samp(m_interquartile_income_range) > 0 THEN covar_samp(m_child_income_p25, m_interquartile_income_range) / (stddev_samp(m_child_income_p25) * stddev_samp(m_interquartile_income_range)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m2
UNION ALL
SELECT 'child_income_p25' AS target, 'child_income_p25' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_child_income_p25) > 0 AND stddev_samp(m_child_income_p25) > 0 THEN covar_samp(m_child_income_p25, m_child_income_p25) / (stddev_samp(m_child_income_p25) * stddev_samp(m_child_income_p25)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m2
UNION ALL
SELECT 'child_income_p25' AS target, 'median_parent_income' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_child_income_p25) > 0 AND stddev_samp(m_median_parent_income) > 0 THEN covar_samp(m_child_income_p25, m_median_parent_income) / (stddev_samp(m_child_income_p25) * stddev_samp(m_median_parent_income)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m2
UNION ALL
SELECT 'child_income_p25' AS target, 'share_p25_p75' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_child_income_p25) > 0 AND stddev_samp(m_share_p25_p75) > 0 THEN covar_samp(m_child_income_p25, m_share_p25_p75) / (stddev_samp(m_child_income_p25) * stddev_samp(m_share_p25_p75)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m2
UNION ALL
SELECT 'child_income_p25' AS target, 'incarceration_rate' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_child_income_p25) > 0 AND stddev_samp(m_incarceration_rate) > 0 THEN covar_samp(m_child_income_p25, m_incarceration_rate) / (stddev_samp(m_child_income_p25) * stddev_samp(m_incarceration_rate)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m2
UNION ALL
SELECT 'child_income_p25' AS target, 'gini' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_child_income_p25) > 0 AND stddev_samp(m_gini) > 0 THEN covar_samp(m_child_income_p25, m_gini) / (stddev_samp(m_child_income_p25) * stddev_samp(m_gini)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m2
UNION ALL
SELECT 'child_income_p25' AS target, 'kids_below_median' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_child_income_p25) > 0 AND stddev_samp(m_kids_below_median) > 0 THEN covar_samp(m_child_income_p25, m_kids_below_median) / (stddev_samp(m_child_income_p25) * stddev_samp(m_kids_below_median)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m2
UNION ALL
SELECT 'median_parent_income' AS target, 'absolute_upward_mobility' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_median_parent_income) > 0 AND stddev_samp(m_absolute_upward_mobility) > 0 THEN covar_samp(m_median_parent_income, m_absolute_upward_mobility) / (stddev_samp(m_median_parent_income) * stddev_samp(m_absolute_upward_mobility)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m3
UNION ALL
SELECT 'median_parent_income' AS target, 'interquartile_income_range' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_median_parent_income) > 0 AND stddev_samp(m_interquartile_income_range) > 0 THEN covar_samp(m_median_parent_income, m_interquartile_income_range) / (stddev_samp(m_median_parent_income) * stddev_samp(m_interquartile_income_range)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m3
UNION ALL
SELECT 'median_parent_income' AS target, 'child_income_p25' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_median_parent_income) > 0 AND stddev_samp(m_child_income_p25) > 0 THEN covar_samp(m_median_parent_income, m_child_income_p25) / (stddev_samp(m_median_parent_income) * stddev_samp(m_child_income_p25)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m3
UNION ALL
SELECT 'median_parent_income' AS target, 'median_parent_income' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_median_parent_income) > 0 AND stddev_samp(m_median_parent_income) > 0 THEN covar_samp(m_median_parent_income, m_median_parent_income) / (stddev_samp(m_median_parent_income) * stddev_samp(m_median_parent_income)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m3
UNION ALL
SELECT 'median_parent_income' AS target, 'share_p25_p75' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_median_parent_income) > 0 AND stddev_samp(m_share_p25_p75) > 0 THEN covar_samp(m_median_parent_income, m_share_p25_p75) / (stddev_samp(m_median_parent_income) * stddev_samp(m_share_p25_p75)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m3
UNION ALL
SELECT 'median_parent_income' AS target, 'incarceration_rate' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_median_parent_income) > 0 AND stddev_samp(m_incarceration_rate) > 0 THEN covar_samp(m_median_parent_income, m_incarceration_rate) / (stddev_samp(m_median_parent_income) * stddev_samp(m_incarceration_rate)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m3
UNION ALL
SELECT 'median_parent_income' AS target, 'gini' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_median_parent_income) > 0 AND stddev_samp(m_gini) > 0 THEN covar_samp(m_median_parent_income, m_gini) / (stddev_samp(m_median_parent_income) * stddev_samp(m_gini)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m3
UNION ALL
SELECT 'median_parent_income' AS target, 'kids_below_median' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_median_parent_income) > 0 AND stddev_samp(m_kids_below_median) > 0 THEN covar_samp(m_median_parent_income, m_kids_below_median) / (stddev_samp(m_median_parent_income) * stddev_samp(m_kids_below_median)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m3
UNION ALL
SELECT 'share_p25_p75' AS target, 'absolute_upward_mobility' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_share_p25_p75) > 0 AND stddev_samp(m_absolute_upward_mobility) > 0 THEN covar_samp(m_share_p25_p75, m_absolute_upward_mobility) / (stddev_samp(m_share_p25_p75) * stddev_samp(m_absolute_upward_mobility)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m4
UNION ALL
SELECT 'share_p25_p75' AS target, 'interquartile_income_range' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_share_p25_p75) > 0 AND stddev_samp(m_interquartile_income_range) > 0 THEN covar_samp(m_share_p25_p75, m_interquartile_income_range) / (stddev_samp(m_share_p25_p75) * stddev_samp(m_interquartile_income_range)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m4
UNION ALL
SELECT 'share_p25_p75' AS target, 'child_income_p25' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_share_p25_p75) > 0 AND stddev_samp(m_child_income_p25) > 0 THEN covar_samp(m_share_p25_p75, m_child_income_p25) / (stddev_samp(m_share_p25_p75) * stddev_samp(m_child_income_p25)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m4
UNION ALL
SELECT 'share_p25_p75' AS target, 'median_parent_income' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_share_p25_p75) > 0 AND stddev_samp(m_median_parent_income) > 0 THEN covar_samp(m_share_p25_p75, m_median_parent_income) / (stddev_samp(m_share_p25_p75) * stddev_samp(m_median_parent_income)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m4
UNION ALL
SELECT 'share_p25_p75' AS target, 'share_p25_p75' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_share_p25_p75) > 0 AND stddev_samp(m_share_p25_p75) > 0 THEN covar_samp(m_share_p25_p75, m_share_p25_p75) / (stddev_samp(m_share_p25_p75) * stddev_samp(m_share_p25_p75)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m4
UNION ALL
SELECT 'share_p25_p75' AS target, 'incarceration_rate' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_share_p25_p75) > 0 AND stddev_samp(m_incarceration_rate) > 0 THEN covar_samp(m_share_p25_p75, m_incarceration_rate) / (stddev_samp(m_share_p25_p75) * stddev_samp(m_incarceration_rate)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m4
UNION ALL
SELECT 'share_p25_p75' AS target, 'gini' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_share_p25_p75) > 0 AND stddev_samp(m_gini) > 0 THEN covar_samp(m_share_p25_p75, m_gini) / (stddev_samp(m_share_p25_p75) * stddev_samp(m_gini)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m4
UNION ALL
SELECT 'share_p25_p75' AS target, 'kids_below_median' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_share_p25_p75) > 0 AND stddev_samp(m_kids_below_median) > 0 THEN covar_samp(m_share_p25_p75, m_kids_below_median) / (stddev_samp(m_share_p25_p75) * stddev_samp(m_kids_below_median)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m4
UNION ALL
SELECT 'incarceration_rate' AS target, 'absolute_upward_mobility' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_incarceration_rate) > 0 AND stddev_samp(m_absolute_upward_mobility) > 0 THEN covar_samp(m_incarceration_rate, m_absolute_upward_mobility) / (stddev_samp(m_incarceration_rate) * stddev_samp(m_absolute_upward_mobility)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m5
UNION ALL
SELECT 'incarceration_rate' AS target, 'interquartile_income_range' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_incarceration_rate) > 0 AND stddev_samp(m_interquartile_income_range) > 0 THEN covar_samp(m_incarceration_rate, m_interquartile_income_range) / (stddev_samp(m_incarceration_rate) * stddev_samp(m_interquartile_income_range)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m5
UNION ALL
SELECT 'incarceration_rate' AS target, 'child_income_p25' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_incarceration_rate) > 0 AND stddev_samp(m_child_income_p25) > 0 THEN covar_samp(m_incarceration_rate, m_child_income_p25) / (stddev_samp(m_incarceration_rate) * stddev_samp(m_child_income_p25)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m5
UNION ALL
SELECT 'incarceration_rate' AS target, 'median_parent_income' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_incarceration_rate) > 0 AND stddev_samp(m_median_parent_income) > 0 THEN covar_samp(m_incarceration_rate, m_median_parent_income) / (stddev_samp(m_incarceration_rate) * stddev_samp(m_median_parent_income)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m5
UNION ALL
SELECT 'incarceration_rate' AS target, 'share_p25_p75' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_incarceration_rate) > 0 AND stddev_samp(m_share_p25_p75) > 0 THEN covar_samp(m_incarceration_rate, m_share_p25_p75) / (stddev_samp(m_incarceration_rate) * stddev_samp(m_share_p25_p75)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m5
UNION ALL
SELECT 'incarceration_rate' AS target, 'incarceration_rate' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_incarceration_rate) > 0 AND stddev_samp(m_incarceration_rate) > 0 THEN covar_samp(m_incarceration_rate, m_incarceration_rate) / (stddev_samp(m_incarceration_rate) * stddev_samp(m_incarceration_rate)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m5
UNION ALL
SELECT 'incarceration_rate' AS target, 'gini' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_incarceration_rate) > 0 AND stddev_samp(m_gini) > 0 THEN covar_samp(m_incarceration_rate, m_gini) / (stddev_samp(m_incarceration_rate) * stddev_samp(m_gini)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m5
UNION ALL
SELECT 'incarceration_rate' AS target, 'kids_below_median' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_incarceration_rate) > 0 AND stddev_samp(m_kids_below_median) > 0 THEN covar_samp(m_incarceration_rate, m_kids_below_median) / (stddev_samp(m_incarceration_rate) * stddev_samp(m_kids_below_median)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m5
UNION ALL
SELECT 'gini' AS target, 'absolute_upward_mobility' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_gini) > 0 AND stddev_samp(m_absolute_upward_mobility) > 0 THEN covar_samp(m_gini, m_absolute_upward_mobility) / (stddev_samp(m_gini) * stddev_samp(m_absolute_upward_mobility)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m6
UNION ALL
SELECT 'gini' AS target, 'interquartile_income_range' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_gini) > 0 AND stddev_samp(m_interquartile_income_range) > 0 THEN covar_samp(m_gini, m_interquartile_income_range) / (stddev_samp(m_gini) * stddev_samp(m_interquartile_income_range)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m6
UNION ALL
SELECT 'gini' AS target, 'child_income_p25' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_gini) > 0 AND stddev_samp(m_child_income_p25) > 0 THEN covar_samp(m_gini, m_child_income_p25) / (stddev_samp(m_gini) * stddev_samp(m_child_income_p25)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m6
UNION ALL
SELECT 'gini' AS target, 'median_parent_income' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_gini) > 0 AND stddev_samp(m_median_parent_income) > 0 THEN covar_samp(m_gini, m_median_parent_income) / (stddev_samp(m_gini) * stddev_samp(m_median_parent_income)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m6
UNION ALL
SELECT 'gini' AS target, 'share_p25_p75' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_gini) > 0 AND stddev_samp(m_share_p25_p75) > 0 THEN covar_samp(m_gini, m_share_p25_p75) / (stddev_samp(m_gini) * stddev_samp(m_share_p25_p75)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m6
UNION ALL
SELECT 'gini' AS target, 'incarceration_rate' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_gini) > 0 AND stddev_samp(m_incarceration_rate) > 0 THEN covar_samp(m_gini, m_incarceration_rate) / (stddev_samp(m_gini) * stddev_samp(m_incarceration_rate)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m6
UNION ALL
SELECT 'gini' AS target, 'gini' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_gini) > 0 AND stddev_samp(m_gini) > 0 THEN covar_samp(m_gini, m_gini) / (stddev_samp(m_gini) * stddev_samp(m_gini)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m6
UNION ALL
SELECT 'gini' AS target, 'kids_below_median' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_gini) > 0 AND stddev_samp(m_kids_below_median) > 0 THEN covar_samp(m_gini, m_kids_below_median) / (stddev_samp(m_gini) * stddev_samp(m_kids_below_median)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m6
UNION ALL
SELECT 'kids_below_median' AS target, 'absolute_upward_mobility' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_kids_below_median) > 0 AND stddev_samp(m_absolute_upward_mobility) > 0 THEN covar_samp(m_kids_below_median, m_absolute_upward_mobility) / (stddev_samp(m_kids_below_median) * stddev_samp(m_absolute_upward_mobility)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m7
UNION ALL
SELECT 'kids_below_median' AS target, 'interquartile_income_range' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_kids_below_median) > 0 AND stddev_samp(m_interquartile_income_range) > 0 THEN covar_samp(m_kids_below_median, m_interquartile_income_range) / (stddev_samp(m_kids_below_median) * stddev_samp(m_interquartile_income_range)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m7
UNION ALL
SELECT 'kids_below_median' AS target, 'child_income_p25' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_kids_below_median) > 0 AND stddev_samp(m_child_income_p25) > 0 THEN covar_samp(m_kids_below_median, m_child_income_p25) / (stddev_samp(m_kids_below_median) * stddev_samp(m_child_income_p25)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m7
UNION ALL
SELECT 'kids_below_median' AS target, 'median_parent_income' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_kids_below_median) > 0 AND stddev_samp(m_median_parent_income) > 0 THEN covar_samp(m_kids_below_median, m_median_parent_income) / (stddev_samp(m_kids_below_median) * stddev_samp(m_median_parent_income)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m7
UNION ALL
SELECT 'kids_below_median' AS target, 'share_p25_p75' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_kids_below_median) > 0 AND stddev_samp(m_share_p25_p75) > 0 THEN covar_samp(m_kids_below_median, m_share_p25_p75) / (stddev_samp(m_kids_below_median) * stddev_samp(m_share_p25_p75)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m7
UNION ALL
SELECT 'kids_below_median' AS target, 'incarceration_rate' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_kids_below_median) > 0 AND stddev_samp(m_incarceration_rate) > 0 THEN covar_samp(m_kids_below_median, m_incarceration_rate) / (stddev_samp(m_kids_below_median) * stddev_samp(m_incarceration_rate)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m7
UNION ALL
SELECT 'kids_below_median' AS target, 'gini' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_kids_below_median) > 0 AND stddev_samp(m_gini) > 0 THEN covar_samp(m_kids_below_median, m_gini) / (stddev_samp(m_kids_below_median) * stddev_samp(m_gini)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m7
UNION ALL
SELECT 'kids_below_median' AS target, 'kids_below_median' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_kids_below_median) > 0 AND stddev_samp(m_kids_below_median) > 0 THEN covar_samp(m_kids_below_median, m_kids_below_median) / (stddev_samp(m_kids_below_median) * stddev_samp(m_kids_below_median)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m7
)
SELECT target AS col_a, feature AS col_b, r, n FROM corr
