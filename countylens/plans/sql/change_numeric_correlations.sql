-- uses: counties, place_keys, centroids, observations, area_changes, shock
m AS (SELECT ok, CASE WHEN ok THEN change END AS m_change, CASE WHEN ok THEN county_fips END AS m_county_fips, CASE WHEN ok THEN absolute_upward_mobility END AS m_absolute_upward_mobility, CASE WHEN ok THEN interquartile_income_range END AS m_interquartile_income_range, CASE WHEN ok THEN child_income_p25 END AS m_child_income_p25, CASE WHEN ok THEN median_parent_income END AS m_median_parent_income, CASE WHEN ok THEN share_p25_p75 END AS m_share_p25_p75, CASE WHEN ok THEN incarceration_rate END AS m_incarceration_rate, CASE WHEN ok THEN gini END AS m_gini, CASE WHEN ok THEN kids_below_median END AS m_kids_below_median, CASE WHEN ok THEN latitude END AS m_latitude, CASE WHEN ok THEN longitude END AS m_longitude, CASE WHEN ok THEN rate_before END AS m_rate_before, CASE WHEN ok THEN rate_after END AS m_rate_after FROM (SELECT *, change IS NOT NULL AND NOT isnan(change) AND county_fips IS NOT NULL AND NOT isnan(county_fips) AND absolute_upward_mobility IS NOT NULL AND NOT isnan(absolute_upward_mobility) AND interquartile_income_range IS NOT NULL AND NOT isnan(interquartile_income_range) AND child_income_p25 IS NOT NULL AND NOT isnan(child_income_p25) AND median_parent_income IS NOT NULL AND NOT isnan(median_parent_income) AND share_p25_p75 IS NOT NULL AND NOT isnan(share_p25_p75) AND incarceration_rate IS NOT NULL AND NOT isnan(incarceration_rate) AND gini IS NOT NULL AND NOT isnan(gini) AND kids_below_median IS NOT NULL AND NOT isnan(kids_below_median) AND latitude IS NOT NULL AND NOT isnan(latitude) AND longitude IS NOT NULL AND NOT isnan(longitude) AND rate_before IS NOT NULL AND NOT isnan(rate_before) AND rate_after IS NOT NULL AND NOT isnan(rate_after) AS ok FROM shock)),
corr AS (
SELECT 'change' AS target, 'county_fips' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_change) > 0 AND stddev_samp(m_county_fips) > 0 THEN covar_samp(m_change, m_county_fips) / (stddev_samp(m_change) * stddev_samp(m_county_fips)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m
UNION ALL
SELECT 'change' AS target, 'absolute_upward_mobility' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_change) > 0 AND stddev_samp(m_absolute_upward_mobility) > 0 THEN covar_samp(m_change, m_absolute_upward_mobility) / (stddev_samp(m_change) * stddev_samp(m_absolute_upward_mobility)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m
UNION ALL
SELECT 'change' AS target, 'interquartile_income_range' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_change) > 0 AND stddev_samp(m_interquartile_income_range) > 0 THEN covar_samp(m_change, m_interquartile_income_range) / (stddev_samp(m_change) * stddev_samp(m_interquartile_income_range)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m
UNION ALL
SELECT 'change' AS target, 'child_income_p25' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_change) > 0 AND stddev_samp(m_child_income_p25) > 0 THEN covar_samp(m_change, m_child_income_p25) / (stddev_samp(m_change) * stddev_samp(m_child_income_p25)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m
UNION ALL
SELECT 'change' AS target, 'median_parent_income' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_change) > 0 AND stddev_samp(m_median_parent_income) > 0 THEN covar_samp(m_change, m_median_parent_income) / (stddev_samp(m_change) * stddev_samp(m_median_parent_income)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m
UNION ALL
SELECT 'change' AS target, 'share_p25_p75' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_change) > 0 AND stddev_samp(m_share_p25_p75) > 0 THEN covar_samp(m_change, m_share_p25_p75) / (stddev_samp(m_change) * stddev_samp(m_share_p25_p75)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m
UNION ALL
SELECT 'change' AS target, 'incarceration_rate' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_change) > 0 AND stddev_samp(m_incarceration_rate) > 0 THEN covar_samp(m_change, m_incarceration_rate) / (stddev_samp(m_change) * stddev_samp(m_incarceration_rate)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m
UNION ALL
SELECT 'change' AS target, 'gini' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_change) > 0 AND stddev_samp(m_gini) > 0 THEN covar_samp(m_change, m_gini) / (stddev_samp(m_change) * stddev_samp(m_gini)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m
UNION ALL
SELECT 'change' AS target, 'kids_below_median' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_change) > 0 AND stddev_samp(m_kids_below_median) > 0 THEN covar_samp(m_change, m_kids_below_median) / (stddev_samp(m_change) * stddev_samp(m_kids_below_median)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m
UNION ALL
SELECT 'change' AS target, 'latitude' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_change) > 0 AND stddev_samp(m_latitude) > 0 THEN covar_samp(m_change, m_latitude) / (stddev_samp(m_change) * stddev_samp(m_latitude)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m
UNION ALL
SELECT 'change' AS target, 'longitude' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_change) > 0 AND stddev_samp(m_longitude) > 0 THEN covar_samp(m_change, m_longitude) / (stddev_samp(m_change) * stddev_samp(m_longitude)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m
UNION ALL
SELECT 'change' AS target, 'rate_before' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_change) > 0 AND stddev_samp(m_rate_before) > 0 THEN covar_samp(m_change, m_rate_before) / (stddev_samp(m_change) * stddev_samp(m_rate_before)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m
UNION ALL
SELECT 'change' AS target, 'rate_after' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_change) > 0 AND stddev_samp(m_rate_after) > 0 THEN covar_samp(m_change, m_rate_after) / (stddev_samp(m_change) * stddev_samp(m_rate_after)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m
)
SELECT feature, r, n, rank FROM (SELECT *, CAST(row_number() OVER (PARTITION BY target ORDER BY r ASC NULLS LAST, feature) AS INTEGER) AS rank FROM corr)
