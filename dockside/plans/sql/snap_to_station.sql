-- uses: snapped_calls
SELECT * FROM snapped_calls
