state_keys AS (
  SELECT lower(upper(regexp_replace(state_name, '^\s+|\s+$', '', 'g'))) AS k, state_name, state_abbr
  FROM state_codes
)
