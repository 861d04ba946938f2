-- The values of the field readouts in which none is missing.
-- uses: readout_values
SELECT row_no, variable, value FROM readout_values
WHERE origin = 'field'
QUALIFY bool_and(value IS NOT NULL) OVER (PARTITION BY row_no)
