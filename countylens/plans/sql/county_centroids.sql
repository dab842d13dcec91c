-- uses: centroids
SELECT * FROM centroids
