-- uses: 
SELECT DISTINCT county_fips,
       CASE WHEN state_fips >= 0 AND county >= 0 THEN lpad(CAST(CAST(state_fips AS BIGINT) * 1000 + county AS VARCHAR), 5, '0') END AS region_code
FROM county_outcomes
