-- uses: 
rows AS (
  SELECT DISTINCT date, county, state, fips, cases, deaths, reported_at FROM case_reports WHERE fips IS NOT NULL
), ranked AS (
  SELECT fips, date, cases,
         count(*) OVER (PARTITION BY fips, date) AS n_versions,
         row_number() OVER (PARTITION BY fips, date ORDER BY reported_at, cases) AS first_rank,
         row_number() OVER (PARTITION BY fips, date ORDER BY reported_at DESC, cases DESC, deaths DESC NULLS LAST) AS final_rank
  FROM rows
)
SELECT fips, date, CAST(max(n_versions) AS BIGINT) AS n_versions,
       max(CASE WHEN first_rank = 1 THEN cases END) AS first_cases,
       max(CASE WHEN final_rank = 1 THEN cases END) AS final_cases,
       CAST(max(CASE WHEN final_rank = 1 THEN cases END) - max(CASE WHEN first_rank = 1 THEN cases END) AS BIGINT) AS delta
FROM ranked GROUP BY 1, 2 HAVING max(n_versions) >= 2
