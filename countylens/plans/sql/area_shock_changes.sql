-- uses: observations, area_changes
SELECT * FROM area_changes
