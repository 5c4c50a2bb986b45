-- Pauses of more than six hours between a vendor's pickups.
WITH pickups AS (
    SELECT DISTINCT vendorid, tpep_pickup_datetime AS pickup
    FROM trips
    WHERE vendorid IS NOT NULL
      AND date_trunc('month', pickup) BETWEEN (SELECT date_trunc('month', min(file_month)) FROM trips)
                                          AND (SELECT date_trunc('month', max(file_month)) FROM trips)
)
SELECT vendorid, lag(pickup) OVER (PARTITION BY vendorid ORDER BY pickup) AS gap_start, pickup AS gap_end,
       epoch(gap_end - gap_start) / 3600 AS gap_hours
FROM pickups
QUALIFY gap_hours > 6
