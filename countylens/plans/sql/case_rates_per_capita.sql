-- uses: counties, current, month_snapshot
people AS (
  SELECT county_fips, max(population) AS population FROM county_population
  WHERE year = 2020 AND population >= 1 GROUP BY 1),
rates AS (
  SELECT c.*, 100000.0::DOUBLE * cases / population AS cases_per_100k, 100000.0::DOUBLE * deaths / population AS deaths_per_100k
  FROM counties c JOIN october o ON o.fips = c.county_fips JOIN people p ON p.county_fips = c.county_fips),
complete AS (
  SELECT * FROM rates WHERE cases_per_100k IS NOT NULL AND deaths_per_100k IS NOT NULL
    AND absolute_upward_mobility IS NOT NULL
    AND interquartile_income_range IS NOT NULL
    AND child_income_p25 IS NOT NULL
    AND median_parent_income IS NOT NULL
    AND share_p25_p75 IS NOT NULL
    AND incarceration_rate IS NOT NULL
    AND gini IS NOT NULL
    AND kids_below_median IS NOT NULL
),
targets AS (UNPIVOT complete ON cases_per_100k, deaths_per_100k INTO NAME target VALUE y),
pairs AS (UNPIVOT targets ON absolute_upward_mobility, interquartile_income_range, child_income_p25, median_parent_income, share_p25_p75, incarceration_rate, gini, kids_below_median INTO NAME feature VALUE x),
corr AS (
  SELECT target, feature, count(*) AS n,
         CASE WHEN count(*) >= 2 AND stddev_samp(x) > 0 AND stddev_samp(y) > 0
              THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END AS r
  FROM pairs GROUP BY 1, 2)
SELECT target, feature, r, n, CAST(row_number() OVER (PARTITION BY target ORDER BY r DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM corr
