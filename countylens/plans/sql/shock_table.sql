-- uses: counties, place_keys, centroids, observations, area_changes, shock
SELECT * FROM shock
