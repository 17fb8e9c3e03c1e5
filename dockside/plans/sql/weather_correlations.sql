-- uses: correlations
SELECT * FROM correlations
