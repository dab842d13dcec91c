-- uses: counties, place_keys, centroids, observations, area_changes, shock
SELECT CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE change IS NULL) AS BIGINT) AS n_null_change,
       CAST(count(*) FILTER (WHERE change IS NOT NULL AND absolute_upward_mobility IS NOT NULL AND interquartile_income_range IS NOT NULL AND child_income_p25 IS NOT NULL AND median_parent_income IS NOT NULL AND share_p25_p75 IS NOT NULL) AS BIGINT) AS n_complete,
       CAST(count(*) FILTER (WHERE change IS NOT NULL AND absolute_upward_mobility IS NOT NULL AND interquartile_income_range IS NOT NULL AND child_income_p25 IS NOT NULL AND median_parent_income IS NOT NULL AND share_p25_p75 IS NOT NULL AND change > 10) AS BIGINT) AS n_above
FROM shock
