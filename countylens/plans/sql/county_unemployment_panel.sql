-- uses: observations, area_changes, panel
SELECT area_code, year, month, rate, unemployed, employed, labor_force FROM panel WHERE area_type_code = 'F'
