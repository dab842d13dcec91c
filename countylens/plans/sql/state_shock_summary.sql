-- uses: counties, place_keys, centroids, observations, area_changes, shock
state_area AS (
  SELECT lower(upper(area_text)) AS k, arg_min(change, area_code) AS state_change
  FROM area_changes WHERE area_type_code = 'A' GROUP BY 1
)
SELECT s.state, s.state_abbr, CAST(count(*) AS BIGINT) AS counties, CAST(count(s.change) AS BIGINT) AS with_change,
       CAST(count(*) FILTER (WHERE s.change > 10) AS BIGINT) AS above_10,
       avg(s.change) AS mean_change, min(s.change) AS min_change, max(s.change) AS max_change,
       max(a.state_change) AS state_change
FROM shock s LEFT JOIN state_area a ON a.k = lower(upper(s.state))
GROUP BY 1, 2
