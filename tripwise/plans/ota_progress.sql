-- Per chunk: running bytes, percent of the download size and elapsed h/m/s.
WITH c AS (SELECT DISTINCT * FROM ota_chunks),
w AS (
    SELECT *, sum(chunk_bytes) OVER (PARTITION BY camera_id, job_id, ota_start_time ORDER BY chunk_time
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS downloaded,
              max(total_size) OVER (PARTITION BY camera_id, job_id, ota_start_time) AS size,
              (epoch_us(chunk_time) - epoch_us(ota_start_time)) // 1000000 AS el
    FROM c
)
SELECT camera_id, job_id, ota_start_time, chunk_time, CAST(downloaded AS BIGINT) AS downloaded,
       round(CAST(downloaded AS DOUBLE) / size * 100e0, 2) AS percent,
       CAST(el // 3600 AS INTEGER) AS h, CAST((el % 3600) // 60 AS INTEGER) AS m, CAST(el % 60 AS INTEGER) AS s
FROM w
