-- uses: current
SELECT * FROM current
