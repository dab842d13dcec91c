mask AS (
  SELECT county_fips, never, rarely, sometimes, frequently, always, share_sum, mask_score FROM (
    SELECT CAST(regexp_replace(county_fips, '^\s+|\s+$', '', 'g') AS BIGINT) AS county_fips,
           never, rarely, sometimes, frequently, always,
           never + rarely + sometimes + frequently + always AS share_sum,
           never * 0.0 + rarely * 0.25 + sometimes * 0.5 + frequently * 0.75 + always * 1.0 AS mask_score,
           row_number() OVER (PARTITION BY CAST(regexp_replace(county_fips, '^\s+|\s+$', '', 'g') AS BIGINT) ORDER BY county_fips) AS rn
    FROM mask_survey
    WHERE regexp_matches(regexp_replace(county_fips, '^\s+|\s+$', '', 'g'), '^[0-9]+$')
      AND never >= 0 AND rarely >= 0 AND sometimes >= 0 AND frequently >= 0 AND always >= 0
      AND abs(never + rarely + sometimes + frequently + always - 1) <= 0.01)
  WHERE rn = 1
)
