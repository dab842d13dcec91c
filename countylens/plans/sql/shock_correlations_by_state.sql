-- uses: counties, place_keys, centroids, observations, area_changes, shock
m AS (SELECT state_abbr, change IS NOT NULL AND absolute_upward_mobility IS NOT NULL AND interquartile_income_range IS NOT NULL AND child_income_p25 IS NOT NULL AND median_parent_income IS NOT NULL AND share_p25_p75 IS NOT NULL AND incarceration_rate IS NOT NULL AND gini IS NOT NULL AND kids_below_median IS NOT NULL AS ok, CASE WHEN change IS NOT NULL AND absolute_upward_mobility IS NOT NULL AND interquartile_income_range IS NOT NULL AND child_income_p25 IS NOT NULL AND median_parent_income IS NOT NULL AND share_p25_p75 IS NOT NULL AND incarceration_rate IS NOT NULL AND gini IS NOT NULL AND kids_below_median IS NOT NULL THEN change END AS m_change, CASE WHEN change IS NOT NULL AND absolute_upward_mobility IS NOT NULL AND interquartile_income_range IS NOT NULL AND child_income_p25 IS NOT NULL AND median_parent_income IS NOT NULL AND share_p25_p75 IS NOT NULL AND incarceration_rate IS NOT NULL AND gini IS NOT NULL AND kids_below_median IS NOT NULL THEN absolute_upward_mobility END AS m_absolute_upward_mobility, CASE WHEN change IS NOT NULL AND absolute_upward_mobility IS NOT NULL AND interquartile_income_range IS NOT NULL AND child_income_p25 IS NOT NULL AND median_parent_income IS NOT NULL AND share_p25_p75 IS NOT NULL AND incarceration_rate IS NOT NULL AND gini IS NOT NULL AND kids_below_median IS NOT NULL THEN interquartile_income_range END AS m_interquartile_income_range, CASE WHEN change IS NOT NULL AND absolute_upward_mobility IS NOT NULL AND interquartile_income_range IS NOT NULL AND child_income_p25 IS NOT NULL AND median_parent_income IS NOT NULL AND share_p25_p75 IS NOT NULL AND incarceration_rate IS NOT NULL AND gini IS NOT NULL AND kids_below_median IS NOT NULL THEN child_income_p25 END AS m_child_income_p25, CASE WHEN change IS NOT NULL AND absolute_upward_mobility IS NOT NULL AND interquartile_income_range IS NOT NULL AND child_income_p25 IS NOT NULL AND median_parent_income IS NOT NULL AND share_p25_p75 IS NOT NULL AND incarceration_rate IS NOT NULL AND gini IS NOT NULL AND kids_below_median IS NOT NULL THEN median_parent_income END AS m_median_parent_income, CASE WHEN change IS NOT NULL AND absolute_upward_mobility IS NOT NULL AND interquartile_income_range IS NOT NULL AND child_income_p25 IS NOT NULL AND median_parent_income IS NOT NULL AND share_p25_p75 IS NOT NULL AND incarceration_rate IS NOT NULL AND gini IS NOT NULL AND kids_below_median IS NOT NULL THEN share_p25_p75 END AS m_share_p25_p75, CASE WHEN change IS NOT NULL AND absolute_upward_mobility IS NOT NULL AND interquartile_income_range IS NOT NULL AND child_income_p25 IS NOT NULL AND median_parent_income IS NOT NULL AND share_p25_p75 IS NOT NULL AND incarceration_rate IS NOT NULL AND gini IS NOT NULL AND kids_below_median IS NOT NULL THEN incarceration_rate END AS m_incarceration_rate, CASE WHEN change IS NOT NULL AND absolute_upward_mobility IS NOT NULL AND interquartile_income_range IS NOT NULL AND child_income_p25 IS NOT NULL AND median_parent_income IS NOT NULL AND share_p25_p75 IS NOT NULL AND incarceration_rate IS NOT NULL AND gini IS NOT NULL AND kids_below_median IS NOT NULL THEN gini END AS m_gini, CASE WHEN change IS NOT NULL AND absolute_upward_mobility IS NOT NULL AND interquartile_income_range IS NOT NULL AND child_income_p25 IS NOT NULL AND median_parent_income IS NOT NULL AND share_p25_p75 IS NOT NULL AND incarceration_rate IS NOT NULL AND gini IS NOT NULL AND kids_below_median IS NOT NULL THEN kids_below_median END AS m_kids_below_median FROM shock),
corr AS (
SELECT state_abbr, 'change' AS target, 'absolute_upward_mobility' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 3 AND stddev_samp(m_change) > 0 AND stddev_samp(m_absolute_upward_mobility) > 0 THEN covar_samp(m_change, m_absolute_upward_mobility) / (stddev_samp(m_change) * stddev_samp(m_absolute_upward_mobility)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m GROUP BY state_abbr
UNION ALL
SELECT state_abbr, 'change' AS target, 'interquartile_income_range' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 3 AND stddev_samp(m_change) > 0 AND stddev_samp(m_interquartile_income_range) > 0 THEN covar_samp(m_change, m_interquartile_income_range) / (stddev_samp(m_change) * stddev_samp(m_interquartile_income_range)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m GROUP BY state_abbr
UNION ALL
SELECT state_abbr, 'change' AS target, 'child_income_p25' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 3 AND stddev_samp(m_change) > 0 AND stddev_samp(m_child_income_p25) > 0 THEN covar_samp(m_change, m_child_income_p25) / (stddev_samp(m_change) * stddev_samp(m_child_income_p25)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m GROUP BY state_abbr
UNION ALL
SELECT state_abbr, 'change' AS target, 'median_parent_income' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 3 AND stddev_samp(m_change) > 0 AND stddev_samp(m_median_parent_income) > 0 THEN covar_samp(m_change, m_median_parent_income) / (stddev_samp(m_change) * stddev_samp(m_median_parent_income)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m GROUP BY state_abbr
UNION ALL
SELECT state_abbr, 'change' AS target, 'share_p25_p75' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 3 AND stddev_samp(m_change) > 0 AND stddev_samp(m_share_p25_p75) > 0 THEN covar_samp(m_change, m_share_p25_p75) / (stddev_samp(m_change) * stddev_samp(m_share_p25_p75)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m GROUP BY state_abbr
UNION ALL
SELECT state_abbr, 'change' AS target, 'incarceration_rate' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 3 AND stddev_samp(m_change) > 0 AND stddev_samp(m_incarceration_rate) > 0 THEN covar_samp(m_change, m_incarceration_rate) / (stddev_samp(m_change) * stddev_samp(m_incarceration_rate)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m GROUP BY state_abbr
UNION ALL
SELECT state_abbr, 'change' AS target, 'gini' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 3 AND stddev_samp(m_change) > 0 AND stddev_samp(m_gini) > 0 THEN covar_samp(m_change, m_gini) / (stddev_samp(m_change) * stddev_samp(m_gini)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m GROUP BY state_abbr
UNION ALL
SELECT state_abbr, 'change' AS target, 'kids_below_median' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 3 AND stddev_samp(m_change) > 0 AND stddev_samp(m_kids_below_median) > 0 THEN covar_samp(m_change, m_kids_below_median) / (stddev_samp(m_change) * stddev_samp(m_kids_below_median)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m GROUP BY state_abbr
)
SELECT state_abbr, feature, r, n FROM corr
