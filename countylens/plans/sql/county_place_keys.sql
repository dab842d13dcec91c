-- uses: counties, place_keys
SELECT * FROM place_keys
