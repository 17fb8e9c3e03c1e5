-- uses: point_distances
SELECT * FROM point_distances
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY distance_km, row_id) = 1
