-- Frequency of each value (null included) of each categorical and binary feature.
WITH c AS (
    SELECT policy_id,
           CAST(nullif(drv_02_cat, -1) AS BIGINT) AS drv_02_cat,
           CAST(nullif(drv_04_cat, -1) AS BIGINT) AS drv_04_cat,
           CAST(nullif(drv_05_cat, -1) AS BIGINT) AS drv_05_cat,
           CAST(nullif(drv_06_bin, -1) AS BIGINT) AS drv_06_bin,
           CAST(nullif(drv_07_bin, -1) AS BIGINT) AS drv_07_bin,
           CAST(nullif(drv_08_bin, -1) AS BIGINT) AS drv_08_bin,
           CAST(nullif(drv_09_bin, -1) AS BIGINT) AS drv_09_bin,
           CAST(nullif(drv_10_bin, -1) AS BIGINT) AS drv_10_bin,
           CAST(nullif(drv_11_bin, -1) AS BIGINT) AS drv_11_bin,
           CAST(nullif(drv_12_bin, -1) AS BIGINT) AS drv_12_bin,
           CAST(nullif(drv_13_bin, -1) AS BIGINT) AS drv_13_bin,
           CAST(nullif(drv_16_bin, -1) AS BIGINT) AS drv_16_bin,
           CAST(nullif(drv_17_bin, -1) AS BIGINT) AS drv_17_bin,
           CAST(nullif(drv_18_bin, -1) AS BIGINT) AS drv_18_bin,
           CAST(nullif(veh_01_cat, -1) AS BIGINT) AS veh_01_cat,
           CAST(nullif(veh_02_cat, -1) AS BIGINT) AS veh_02_cat,
           CAST(nullif(veh_03_cat, -1) AS BIGINT) AS veh_03_cat,
           CAST(nullif(veh_04_cat, -1) AS BIGINT) AS veh_04_cat,
           CAST(nullif(veh_05_cat, -1) AS BIGINT) AS veh_05_cat,
           CAST(nullif(veh_06_cat, -1) AS BIGINT) AS veh_06_cat,
           CAST(nullif(veh_07_cat, -1) AS BIGINT) AS veh_07_cat,
           CAST(nullif(veh_08_cat, -1) AS BIGINT) AS veh_08_cat,
           CAST(nullif(veh_09_cat, -1) AS BIGINT) AS veh_09_cat,
           CAST(nullif(veh_10_cat, -1) AS BIGINT) AS veh_10_cat,
           CAST(nullif(veh_11_cat, -1) AS BIGINT) AS veh_11_cat,
           CAST(nullif(calc_15_bin, -1) AS BIGINT) AS calc_15_bin,
           CAST(nullif(calc_16_bin, -1) AS BIGINT) AS calc_16_bin,
           CAST(nullif(calc_17_bin, -1) AS BIGINT) AS calc_17_bin,
           CAST(nullif(calc_18_bin, -1) AS BIGINT) AS calc_18_bin,
           CAST(nullif(calc_19_bin, -1) AS BIGINT) AS calc_19_bin,
           CAST(nullif(calc_20_bin, -1) AS BIGINT) AS calc_20_bin
    FROM policies
),
t AS (SELECT * FROM c UNPIVOT INCLUDE NULLS (value FOR feature IN (drv_02_cat, drv_04_cat, drv_05_cat, drv_06_bin, drv_07_bin, drv_08_bin, drv_09_bin, drv_10_bin, drv_11_bin, drv_12_bin, drv_13_bin, drv_16_bin, drv_17_bin, drv_18_bin, veh_01_cat, veh_02_cat, veh_03_cat, veh_04_cat, veh_05_cat, veh_06_cat, veh_07_cat, veh_08_cat, veh_09_cat, veh_10_cat, veh_11_cat, calc_15_bin, calc_16_bin, calc_17_bin, calc_18_bin, calc_19_bin, calc_20_bin)))
SELECT feature, value, count(*) AS count FROM t GROUP BY feature, value
