-- uses: observations, area_changes, panel
county_rows AS (
  SELECT regexp_replace(regexp_extract(area_text, '[^,]*$'), '^\s+|\s+$', '', 'g') AS state_abbr, year, month, unemployed, labor_force
  FROM panel WHERE area_type_code = 'F' AND unemployed IS NOT NULL AND labor_force IS NOT NULL
), county_agg AS (
  SELECT state_abbr, year, month, count(*) AS n_counties, sum(unemployed) AS u, sum(labor_force) AS lf FROM county_rows GROUP BY 1, 2, 3
)
SELECT s.state_abbr, p.year, p.month, p.rate AS published_rate,
       CASE WHEN a.lf <> 0 THEN 100.0 * a.u / a.lf END AS county_rate,
       CAST(coalesce(a.n_counties, 0) AS BIGINT) AS n_counties
FROM panel p JOIN state_codes s ON p.area_text = s.state_name
LEFT JOIN county_agg a ON a.state_abbr = s.state_abbr AND a.year = p.year AND a.month = p.month
WHERE p.area_type_code = 'A' AND p.has_rate
