-- uses: current
SELECT state, date, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths, CAST(count(*) AS BIGINT) AS n_places
FROM current GROUP BY 1, 2
