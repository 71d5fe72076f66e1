-- Rows with a guard score; unsafe when at or below its exact 25th percentile.
WITH kept AS (
    SELECT * EXCLUDE (rn),
           (lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS fix
    FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, trip_start, time_stamp
                                       ORDER BY received_at DESC) AS rn
          FROM telemetry
          WHERE camera_id IS NOT NULL AND trip_start IS NOT NULL AND time_stamp IS NOT NULL)
    WHERE rn = 1
),
gp AS (
    SELECT *,
           CASE WHEN mileage IS NOT NULL AND mileage <> 0
                THEN 100e0 * exp(-4e0 * (collision_mileage / mileage)) END AS base,
           list_filter([
               CASE WHEN trim(prewarn) IN ('0', 'False')
                        THEN CASE WHEN coalesce(trim(reaction_c) IN ('001', 'ignored'), false) THEN 0e0 ELSE 50e0 END
                    WHEN trim(prewarn) IN ('1', 'True')
                        THEN CASE WHEN coalesce(trim(reaction_c) = 'ignored', false) THEN 0e0 ELSE 30e0 END END,
               CASE WHEN situation_s IS NOT NULL AND trim(situation_s) IN ('001', '002', 'brake', 'stop')
                    THEN CASE WHEN coalesce(trim(front_reason) IN ('1', 'True'), false) THEN 90e0 ELSE 50e0 END END,
               CASE WHEN situation_s IS NOT NULL
                    THEN CASE WHEN trim(situation_s) IN ('003', 'accel') AND coalesce(trim(front_reason) IN ('1', 'True'), false)
                              THEN 0e0 ELSE 70e0 END END,
               CASE WHEN ttc IS NOT NULL AND ttc <> 0 THEN 100e0 * exp(-0.05e0 * (front_distance / ttc)) END,
               CASE WHEN front_reduction_speed > 0
                    THEN CASE WHEN (epoch_us(time_stamp) // 1000000) % 86400 <= 14400
                              THEN 100e0 / (1e0 + exp(-0.08e0 * (front_reduction_speed - 100e0))) ELSE 50e0 END END
           ], lambda p: p IS NOT NULL) AS parts
    FROM kept
),
g AS (SELECT camera_id, trip_start, time_stamp, CASE WHEN len(parts) = 0 THEN base ELSE round_even(list_sum(parts) / len(parts) / 100e0 * base, 0) END AS guard_score FROM gp),
c AS (SELECT quantile_cont(guard_score, 0.25) AS cut FROM g WHERE guard_score IS NOT NULL)
SELECT camera_id, trip_start, time_stamp, guard_score, guard_score <= cut AS unsafe
FROM g, c WHERE guard_score IS NOT NULL
