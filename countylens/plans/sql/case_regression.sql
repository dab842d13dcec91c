-- uses: counties, current, month_snapshot
cin AS (
  SELECT c.county_fips, o.cases, c.interquartile_income_range, c.share_p25_p75, CASE WHEN o.cases >= 3000 THEN 1 ELSE 0 END AS case_class
  FROM counties c JOIN october o ON o.fips = c.county_fips
  WHERE o.cases <= 20000 AND c.interquartile_income_range IS NOT NULL AND NOT isnan(c.interquartile_income_range)
    AND c.share_p25_p75 IS NOT NULL AND NOT isnan(c.share_p25_p75)
),
m AS (
  SELECT count(*) AS n, avg(cases) AS my, avg(interquartile_income_range) AS ma, avg(share_p25_p75) AS mb,
         var_samp(interquartile_income_range) AS vaa, var_samp(share_p25_p75) AS vbb,
         covar_samp(interquartile_income_range, share_p25_p75) AS vab,
         covar_samp(interquartile_income_range, cases) AS vay, covar_samp(share_p25_p75, cases) AS vby
  FROM cin
), b AS (
  SELECT n, my, ma, mb,
         CASE WHEN n >= 3 AND vaa * vbb - vab * vab > 1e-10 * vaa * vbb THEN (vbb * vay - vab * vby) / (vaa * vbb - vab * vab) END AS ba,
         CASE WHEN n >= 3 AND vaa * vbb - vab * vab > 1e-10 * vaa * vbb THEN (vaa * vby - vab * vay) / (vaa * vbb - vab * vab) END AS bb
  FROM m
)
SELECT 'intercept' AS term, my - ba * ma - bb * mb AS coefficient, CAST(n AS BIGINT) AS n FROM b
UNION ALL SELECT 'interquartile_income_range', ba, CAST(n AS BIGINT) FROM b
UNION ALL SELECT 'share_p25_p75', bb, CAST(n AS BIGINT) FROM b
