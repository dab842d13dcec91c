observations AS (
  SELECT DISTINCT series_id, year, period,
         CASE WHEN regexp_matches(period, '^M(0[1-9]|1[0-2])$') THEN CAST(substr(period, 2, 2) AS INTEGER) END AS month,
         CASE WHEN regexp_matches(regexp_replace(value, '^\s+|\s+$', '', 'g'), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(regexp_replace(value, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value,
         footnote_codes,
         coalesce(strpos(footnote_codes, 'P') > 0, false) AS preliminary
  FROM labor_observations
)
