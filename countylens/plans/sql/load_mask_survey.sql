-- uses: mask
SELECT * FROM mask
