-- uses: pairs
SELECT station_id, name, rate AS utilization_rate FROM pairs
