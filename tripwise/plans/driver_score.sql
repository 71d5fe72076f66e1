-- Per camera: mean scores (missing = 0), overall and distance.
WITH kept AS (
    SELECT * EXCLUDE (rn),
           (lat IS NOT NULL AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)) AS fix
    FROM (SELECT *, row_number() OVER (PARTITION BY camera_id, trip_start, time_stamp
                                       ORDER BY received_at DESC) AS rn
          FROM telemetry
          WHERE camera_id IS NOT NULL AND trip_start IS NOT NULL AND time_stamp IS NOT NULL)
    WHERE rn = 1
),
sp AS (
    SELECT *, CASE WHEN front IS NULL THEN lim - speed
                   WHEN speed > lim THEN (front - speed) * 2.5e0 - (speed - lim)
                   ELSE (front - speed) * 2.5e0 END AS rel
    FROM (SELECT *, CASE WHEN front_speed > 120 THEN lim ELSE front_speed END AS front
          FROM (SELECT *, coalesce(CAST(speed_limit AS DOUBLE), 120e0) AS lim FROM kept))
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
    FROM sp
),
s AS (
    SELECT camera_id,
           coalesce(CASE WHEN speed IS NULL THEN NULL ELSE round_even(CASE WHEN rel >= 0 THEN 100e0
            ELSE 100e0 * exp(-(rel * rel) / (2e0 * 16.0934e0 * 16.0934e0)) END, 2) END, 0e0) AS s,
           coalesce(round_even(CASE WHEN continuity IS NULL THEN 100e0 * exp(-(bias * bias) / 32e0)
                       WHEN trim(continuity) IN ('0', 'Lane Change/Recenter') THEN 100e0 * exp(-(bias * bias) / 32e0) * 0.8e0
                       WHEN trim(continuity) IN ('1', 'Lane Straddling') THEN 100e0 * exp(-(bias * bias) / 32e0) * 0.5e0 END, 0), 0e0) AS f,
           coalesce(CASE WHEN len(parts) = 0 THEN base ELSE round_even(list_sum(parts) / len(parts) / 100e0 * base, 0) END, 0e0) AS g,
           coalesce(distance, 0e0) AS distance
    FROM gp
)
SELECT camera_id, count(*) AS rows, avg(s) AS speed_score, avg(f) AS focus_score, avg(g) AS guard_score,
       avg((s + f + g) / 3e0) AS overall, avg(distance) AS distance
FROM s GROUP BY camera_id
