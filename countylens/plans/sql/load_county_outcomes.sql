-- uses: counties
SELECT * FROM counties
