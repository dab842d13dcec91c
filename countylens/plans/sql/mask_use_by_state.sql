-- uses: counties, mask
SELECT c.state_abbr, CAST(count(*) AS BIGINT) AS n_counties, avg(m.never) AS never, avg(m.rarely) AS rarely,
       avg(m.sometimes) AS sometimes, avg(m.frequently) AS frequently, avg(m.always) AS always, avg(m.mask_score) AS mask_score
FROM mask m JOIN counties c ON c.county_fips = m.county_fips GROUP BY 1
