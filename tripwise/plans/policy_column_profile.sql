-- Per feature and class: non-null count, distinct values, min, max and mean (-1 as null).
WITH c AS (
    SELECT target,
           CAST(nullif(drv_01, -1) AS DOUBLE) AS drv_01,
           CAST(nullif(drv_02_cat, -1) AS DOUBLE) AS drv_02_cat,
           CAST(nullif(drv_03, -1) AS DOUBLE) AS drv_03,
           CAST(nullif(drv_04_cat, -1) AS DOUBLE) AS drv_04_cat,
           CAST(nullif(drv_05_cat, -1) AS DOUBLE) AS drv_05_cat,
           CAST(nullif(drv_06_bin, -1) AS DOUBLE) AS drv_06_bin,
           CAST(nullif(drv_07_bin, -1) AS DOUBLE) AS drv_07_bin,
           CAST(nullif(drv_08_bin, -1) AS DOUBLE) AS drv_08_bin,
           CAST(nullif(drv_09_bin, -1) AS DOUBLE) AS drv_09_bin,
           CAST(nullif(drv_10_bin, -1) AS DOUBLE) AS drv_10_bin,
           CAST(nullif(drv_11_bin, -1) AS DOUBLE) AS drv_11_bin,
           CAST(nullif(drv_12_bin, -1) AS DOUBLE) AS drv_12_bin,
           CAST(nullif(drv_13_bin, -1) AS DOUBLE) AS drv_13_bin,
           CAST(nullif(drv_14, -1) AS DOUBLE) AS drv_14,
           CAST(nullif(drv_15, -1) AS DOUBLE) AS drv_15,
           CAST(nullif(drv_16_bin, -1) AS DOUBLE) AS drv_16_bin,
           CAST(nullif(drv_17_bin, -1) AS DOUBLE) AS drv_17_bin,
           CAST(nullif(drv_18_bin, -1) AS DOUBLE) AS drv_18_bin,
           CAST(nullif(area_01, -1) AS DOUBLE) AS area_01,
           CAST(nullif(area_02, -1) AS DOUBLE) AS area_02,
           CAST(nullif(area_03, -1) AS DOUBLE) AS area_03,
           CAST(nullif(veh_01_cat, -1) AS DOUBLE) AS veh_01_cat,
           CAST(nullif(veh_02_cat, -1) AS DOUBLE) AS veh_02_cat,
           CAST(nullif(veh_03_cat, -1) AS DOUBLE) AS veh_03_cat,
           CAST(nullif(veh_04_cat, -1) AS DOUBLE) AS veh_04_cat,
           CAST(nullif(veh_05_cat, -1) AS DOUBLE) AS veh_05_cat,
           CAST(nullif(veh_06_cat, -1) AS DOUBLE) AS veh_06_cat,
           CAST(nullif(veh_07_cat, -1) AS DOUBLE) AS veh_07_cat,
           CAST(nullif(veh_08_cat, -1) AS DOUBLE) AS veh_08_cat,
           CAST(nullif(veh_09_cat, -1) AS DOUBLE) AS veh_09_cat,
           CAST(nullif(veh_10_cat, -1) AS DOUBLE) AS veh_10_cat,
           CAST(nullif(veh_11_cat, -1) AS DOUBLE) AS veh_11_cat,
           CAST(nullif(veh_12, -1) AS DOUBLE) AS veh_12,
           CAST(nullif(veh_13, -1) AS DOUBLE) AS veh_13,
           CAST(nullif(veh_14, -1) AS DOUBLE) AS veh_14,
           CAST(nullif(veh_15, -1) AS DOUBLE) AS veh_15,
           CAST(nullif(veh_16, -1) AS DOUBLE) AS veh_16,
           CAST(nullif(calc_01, -1) AS DOUBLE) AS calc_01,
           CAST(nullif(calc_02, -1) AS DOUBLE) AS calc_02,
           CAST(nullif(calc_03, -1) AS DOUBLE) AS calc_03,
           CAST(nullif(calc_04, -1) AS DOUBLE) AS calc_04,
           CAST(nullif(calc_05, -1) AS DOUBLE) AS calc_05,
           CAST(nullif(calc_06, -1) AS DOUBLE) AS calc_06,
           CAST(nullif(calc_07, -1) AS DOUBLE) AS calc_07,
           CAST(nullif(calc_08, -1) AS DOUBLE) AS calc_08,
           CAST(nullif(calc_09, -1) AS DOUBLE) AS calc_09,
           CAST(nullif(calc_10, -1) AS DOUBLE) AS calc_10,
           CAST(nullif(calc_11, -1) AS DOUBLE) AS calc_11,
           CAST(nullif(calc_12, -1) AS DOUBLE) AS calc_12,
           CAST(nullif(calc_13, -1) AS DOUBLE) AS calc_13,
           CAST(nullif(calc_14, -1) AS DOUBLE) AS calc_14,
           CAST(nullif(calc_15_bin, -1) AS DOUBLE) AS calc_15_bin,
           CAST(nullif(calc_16_bin, -1) AS DOUBLE) AS calc_16_bin,
           CAST(nullif(calc_17_bin, -1) AS DOUBLE) AS calc_17_bin,
           CAST(nullif(calc_18_bin, -1) AS DOUBLE) AS calc_18_bin,
           CAST(nullif(calc_19_bin, -1) AS DOUBLE) AS calc_19_bin,
           CAST(nullif(calc_20_bin, -1) AS DOUBLE) AS calc_20_bin
    FROM policies
),
t AS (SELECT * FROM c UNPIVOT INCLUDE NULLS (value FOR feature IN (drv_01, drv_02_cat, drv_03, drv_04_cat, drv_05_cat, drv_06_bin, drv_07_bin, drv_08_bin, drv_09_bin, drv_10_bin, drv_11_bin, drv_12_bin, drv_13_bin, drv_14, drv_15, drv_16_bin, drv_17_bin, drv_18_bin, area_01, area_02, area_03, veh_01_cat, veh_02_cat, veh_03_cat, veh_04_cat, veh_05_cat, veh_06_cat, veh_07_cat, veh_08_cat, veh_09_cat, veh_10_cat, veh_11_cat, veh_12, veh_13, veh_14, veh_15, veh_16, calc_01, calc_02, calc_03, calc_04, calc_05, calc_06, calc_07, calc_08, calc_09, calc_10, calc_11, calc_12, calc_13, calc_14, calc_15_bin, calc_16_bin, calc_17_bin, calc_18_bin, calc_19_bin, calc_20_bin)))
SELECT feature, target, count(value) AS non_null, count(DISTINCT value) AS "distinct",
       min(value) AS min, max(value) AS max, avg(value) AS mean
FROM t GROUP BY feature, target
