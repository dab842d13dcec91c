-- uses: counties, current, month_snapshot
cin AS (
  SELECT c.county_fips, o.cases, c.interquartile_income_range, c.share_p25_p75, CASE WHEN o.cases >= 3000 THEN 1 ELSE 0 END AS case_class
  FROM counties c JOIN october o ON o.fips = c.county_fips
  WHERE o.cases <= 20000 AND c.interquartile_income_range IS NOT NULL AND NOT isnan(c.interquartile_income_range)
    AND c.share_p25_p75 IS NOT NULL AND NOT isnan(c.share_p25_p75)
)
SELECT * FROM cin
