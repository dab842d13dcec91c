-- uses: current, month_snapshot, mask
j AS (SELECT m.*, o.cases, o.deaths FROM mask m JOIN october o ON o.fips = m.county_fips),
m0 AS (SELECT ok, CASE WHEN ok THEN cases END AS m_cases, CASE WHEN ok THEN never END AS m_never, CASE WHEN ok THEN rarely END AS m_rarely, CASE WHEN ok THEN sometimes END AS m_sometimes, CASE WHEN ok THEN frequently END AS m_frequently, CASE WHEN ok THEN always END AS m_always, CASE WHEN ok THEN mask_score END AS m_mask_score FROM (SELECT *, cases IS NOT NULL AND deaths IS NOT NULL AND never IS NOT NULL AND rarely IS NOT NULL AND sometimes IS NOT NULL AND frequently IS NOT NULL AND always IS NOT NULL AND mask_score IS NOT NULL AS ok FROM j)),
m1 AS (SELECT ok, CASE WHEN ok THEN deaths END AS m_deaths, CASE WHEN ok THEN never END AS m_never, CASE WHEN ok THEN rarely END AS m_rarely, CASE WHEN ok THEN sometimes END AS m_sometimes, CASE WHEN ok THEN frequently END AS m_frequently, CASE WHEN ok THEN always END AS m_always, CASE WHEN ok THEN mask_score END AS m_mask_score FROM (SELECT *, cases IS NOT NULL AND deaths IS NOT NULL AND never IS NOT NULL AND rarely IS NOT NULL AND sometimes IS NOT NULL AND frequently IS NOT NULL AND always IS NOT NULL AND mask_score IS NOT NULL AS ok FROM j)),
corr AS (
SELECT 'cases' AS target, 'never' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_cases) > 0 AND stddev_samp(m_never) > 0 THEN covar_samp(m_cases, m_never) / (stddev_samp(m_cases) * stddev_samp(m_never)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'cases' AS target, 'rarely' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_cases) > 0 AND stddev_samp(m_rarely) > 0 THEN covar_samp(m_cases, m_rarely) / (stddev_samp(m_cases) * stddev_samp(m_rarely)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'cases' AS target, 'sometimes' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_cases) > 0 AND stddev_samp(m_sometimes) > 0 THEN covar_samp(m_cases, m_sometimes) / (stddev_samp(m_cases) * stddev_samp(m_sometimes)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'cases' AS target, 'frequently' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_cases) > 0 AND stddev_samp(m_frequently) > 0 THEN covar_samp(m_cases, m_frequently) / (stddev_samp(m_cases) * stddev_samp(m_frequently)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'cases' AS target, 'always' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_cases) > 0 AND stddev_samp(m_always) > 0 THEN covar_samp(m_cases, m_always) / (stddev_samp(m_cases) * stddev_samp(m_always)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'cases' AS target, 'mask_score' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_cases) > 0 AND stddev_samp(m_mask_score) > 0 THEN covar_samp(m_cases, m_mask_score) / (stddev_samp(m_cases) * stddev_samp(m_mask_score)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m0
UNION ALL
SELECT 'deaths' AS target, 'never' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_deaths) > 0 AND stddev_samp(m_never) > 0 THEN covar_samp(m_deaths, m_never) / (stddev_samp(m_deaths) * stddev_samp(m_never)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'deaths' AS target, 'rarely' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_deaths) > 0 AND stddev_samp(m_rarely) > 0 THEN covar_samp(m_deaths, m_rarely) / (stddev_samp(m_deaths) * stddev_samp(m_rarely)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'deaths' AS target, 'sometimes' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_deaths) > 0 AND stddev_samp(m_sometimes) > 0 THEN covar_samp(m_deaths, m_sometimes) / (stddev_samp(m_deaths) * stddev_samp(m_sometimes)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'deaths' AS target, 'frequently' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_deaths) > 0 AND stddev_samp(m_frequently) > 0 THEN covar_samp(m_deaths, m_frequently) / (stddev_samp(m_deaths) * stddev_samp(m_frequently)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'deaths' AS target, 'always' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_deaths) > 0 AND stddev_samp(m_always) > 0 THEN covar_samp(m_deaths, m_always) / (stddev_samp(m_deaths) * stddev_samp(m_always)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
UNION ALL
SELECT 'deaths' AS target, 'mask_score' AS feature, CASE WHEN count(*) FILTER (WHERE ok) >= 2 AND stddev_samp(m_deaths) > 0 AND stddev_samp(m_mask_score) > 0 THEN covar_samp(m_deaths, m_mask_score) / (stddev_samp(m_deaths) * stddev_samp(m_mask_score)) END AS r, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS n FROM m1
)
SELECT target, feature, r, n FROM corr
