-- uses: state_keys_only, observations
q AS (
  SELECT 'county_outcomes' AS source, 'unknown_state' AS reason, count(*) AS rows FROM county_outcomes o
  WHERE NOT EXISTS (SELECT 1 FROM state_keys s WHERE s.k = lower(upper(regexp_replace(o.state, '^\s+|\s+$', '', 'g'))))
  UNION ALL
  SELECT 'mask_survey', 'bad_code', count(*) FROM mask_survey WHERE NOT coalesce(regexp_matches(regexp_replace(county_fips, '^\s+|\s+$', '', 'g'), '^[0-9]+$'), false)
  UNION ALL
  SELECT 'mask_survey', 'bad_shares', count(*) FROM mask_survey
  WHERE regexp_matches(regexp_replace(county_fips, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
    AND NOT coalesce(never >= 0 AND rarely >= 0 AND sometimes >= 0 AND frequently >= 0 AND always >= 0
                     AND abs(never + rarely + sometimes + frequently + always - 1) <= 0.01, false)
  UNION ALL
  SELECT 'sprawl_indices', 'bad_code', count(*) FROM sprawl_indices WHERE NOT coalesce(regexp_matches(regexp_replace(county_fips, '^\s+|\s+$', '', 'g'), '^[0-9]+$'), false)
  UNION ALL
  SELECT 'labor_observations', 'value_missing', count(*) FROM observations WHERE value IS NULL
)
SELECT source, reason, CAST(rows AS BIGINT) AS rows FROM q WHERE rows > 0
