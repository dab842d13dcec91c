-- uses: observations
SELECT * FROM observations
