-- uses: sprawl
SELECT * FROM sprawl
