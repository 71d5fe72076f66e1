-- Per class: rows, missing feature cells (-1 or null) and their share of all cells.
SELECT target, count(*) AS rows, sum(CAST(drv_01 = -1 OR drv_01 IS NULL AS BIGINT) + CAST(drv_02_cat = -1 OR drv_02_cat IS NULL AS BIGINT) + CAST(drv_03 = -1 OR drv_03 IS NULL AS BIGINT) + CAST(drv_04_cat = -1 OR drv_04_cat IS NULL AS BIGINT) + CAST(drv_05_cat = -1 OR drv_05_cat IS NULL AS BIGINT) + CAST(drv_06_bin = -1 OR drv_06_bin IS NULL AS BIGINT) + CAST(drv_07_bin = -1 OR drv_07_bin IS NULL AS BIGINT) + CAST(drv_08_bin = -1 OR drv_08_bin IS NULL AS BIGINT) + CAST(drv_09_bin = -1 OR drv_09_bin IS NULL AS BIGINT) + CAST(drv_10_bin = -1 OR drv_10_bin IS NULL AS BIGINT) + CAST(drv_11_bin = -1 OR drv_11_bin IS NULL AS BIGINT) + CAST(drv_12_bin = -1 OR drv_12_bin IS NULL AS BIGINT) + CAST(drv_13_bin = -1 OR drv_13_bin IS NULL AS BIGINT) + CAST(drv_14 = -1 OR drv_14 IS NULL AS BIGINT) + CAST(drv_15 = -1 OR drv_15 IS NULL AS BIGINT) + CAST(drv_16_bin = -1 OR drv_16_bin IS NULL AS BIGINT) + CAST(drv_17_bin = -1 OR drv_17_bin IS NULL AS BIGINT) + CAST(drv_18_bin = -1 OR drv_18_bin IS NULL AS BIGINT) + CAST(area_01 = -1 OR area_01 IS NULL AS BIGINT) + CAST(area_02 = -1 OR area_02 IS NULL AS BIGINT) + CAST(area_03 = -1 OR area_03 IS NULL AS BIGINT) + CAST(veh_01_cat = -1 OR veh_01_cat IS NULL AS BIGINT) + CAST(veh_02_cat = -1 OR veh_02_cat IS NULL AS BIGINT) + CAST(veh_03_cat = -1 OR veh_03_cat IS NULL AS BIGINT) + CAST(veh_04_cat = -1 OR veh_04_cat IS NULL AS BIGINT) + CAST(veh_05_cat = -1 OR veh_05_cat IS NULL AS BIGINT) + CAST(veh_06_cat = -1 OR veh_06_cat IS NULL AS BIGINT) + CAST(veh_07_cat = -1 OR veh_07_cat IS NULL AS BIGINT) + CAST(veh_08_cat = -1 OR veh_08_cat IS NULL AS BIGINT) + CAST(veh_09_cat = -1 OR veh_09_cat IS NULL AS BIGINT) + CAST(veh_10_cat = -1 OR veh_10_cat IS NULL AS BIGINT) + CAST(veh_11_cat = -1 OR veh_11_cat IS NULL AS BIGINT) + CAST(veh_12 = -1 OR veh_12 IS NULL AS BIGINT) + CAST(veh_13 = -1 OR veh_13 IS NULL AS BIGINT) + CAST(veh_14 = -1 OR veh_14 IS NULL AS BIGINT) + CAST(veh_15 = -1 OR veh_15 IS NULL AS BIGINT) + CAST(veh_16 = -1 OR veh_16 IS NULL AS BIGINT) + CAST(calc_01 = -1 OR calc_01 IS NULL AS BIGINT) + CAST(calc_02 = -1 OR calc_02 IS NULL AS BIGINT) + CAST(calc_03 = -1 OR calc_03 IS NULL AS BIGINT) + CAST(calc_04 = -1 OR calc_04 IS NULL AS BIGINT) + CAST(calc_05 = -1 OR calc_05 IS NULL AS BIGINT) + CAST(calc_06 = -1 OR calc_06 IS NULL AS BIGINT) + CAST(calc_07 = -1 OR calc_07 IS NULL AS BIGINT) + CAST(calc_08 = -1 OR calc_08 IS NULL AS BIGINT) + CAST(calc_09 = -1 OR calc_09 IS NULL AS BIGINT) + CAST(calc_10 = -1 OR calc_10 IS NULL AS BIGINT) + CAST(calc_11 = -1 OR calc_11 IS NULL AS BIGINT) + CAST(calc_12 = -1 OR calc_12 IS NULL AS BIGINT) + CAST(calc_13 = -1 OR calc_13 IS NULL AS BIGINT) + CAST(calc_14 = -1 OR calc_14 IS NULL AS BIGINT) + CAST(calc_15_bin = -1 OR calc_15_bin IS NULL AS BIGINT) + CAST(calc_16_bin = -1 OR calc_16_bin IS NULL AS BIGINT) + CAST(calc_17_bin = -1 OR calc_17_bin IS NULL AS BIGINT) + CAST(calc_18_bin = -1 OR calc_18_bin IS NULL AS BIGINT) + CAST(calc_19_bin = -1 OR calc_19_bin IS NULL AS BIGINT) + CAST(calc_20_bin = -1 OR calc_20_bin IS NULL AS BIGINT)) AS missing,
       sum(CAST(drv_01 = -1 OR drv_01 IS NULL AS BIGINT) + CAST(drv_02_cat = -1 OR drv_02_cat IS NULL AS BIGINT) + CAST(drv_03 = -1 OR drv_03 IS NULL AS BIGINT) + CAST(drv_04_cat = -1 OR drv_04_cat IS NULL AS BIGINT) + CAST(drv_05_cat = -1 OR drv_05_cat IS NULL AS BIGINT) + CAST(drv_06_bin = -1 OR drv_06_bin IS NULL AS BIGINT) + CAST(drv_07_bin = -1 OR drv_07_bin IS NULL AS BIGINT) + CAST(drv_08_bin = -1 OR drv_08_bin IS NULL AS BIGINT) + CAST(drv_09_bin = -1 OR drv_09_bin IS NULL AS BIGINT) + CAST(drv_10_bin = -1 OR drv_10_bin IS NULL AS BIGINT) + CAST(drv_11_bin = -1 OR drv_11_bin IS NULL AS BIGINT) + CAST(drv_12_bin = -1 OR drv_12_bin IS NULL AS BIGINT) + CAST(drv_13_bin = -1 OR drv_13_bin IS NULL AS BIGINT) + CAST(drv_14 = -1 OR drv_14 IS NULL AS BIGINT) + CAST(drv_15 = -1 OR drv_15 IS NULL AS BIGINT) + CAST(drv_16_bin = -1 OR drv_16_bin IS NULL AS BIGINT) + CAST(drv_17_bin = -1 OR drv_17_bin IS NULL AS BIGINT) + CAST(drv_18_bin = -1 OR drv_18_bin IS NULL AS BIGINT) + CAST(area_01 = -1 OR area_01 IS NULL AS BIGINT) + CAST(area_02 = -1 OR area_02 IS NULL AS BIGINT) + CAST(area_03 = -1 OR area_03 IS NULL AS BIGINT) + CAST(veh_01_cat = -1 OR veh_01_cat IS NULL AS BIGINT) + CAST(veh_02_cat = -1 OR veh_02_cat IS NULL AS BIGINT) + CAST(veh_03_cat = -1 OR veh_03_cat IS NULL AS BIGINT) + CAST(veh_04_cat = -1 OR veh_04_cat IS NULL AS BIGINT) + CAST(veh_05_cat = -1 OR veh_05_cat IS NULL AS BIGINT) + CAST(veh_06_cat = -1 OR veh_06_cat IS NULL AS BIGINT) + CAST(veh_07_cat = -1 OR veh_07_cat IS NULL AS BIGINT) + CAST(veh_08_cat = -1 OR veh_08_cat IS NULL AS BIGINT) + CAST(veh_09_cat = -1 OR veh_09_cat IS NULL AS BIGINT) + CAST(veh_10_cat = -1 OR veh_10_cat IS NULL AS BIGINT) + CAST(veh_11_cat = -1 OR veh_11_cat IS NULL AS BIGINT) + CAST(veh_12 = -1 OR veh_12 IS NULL AS BIGINT) + CAST(veh_13 = -1 OR veh_13 IS NULL AS BIGINT) + CAST(veh_14 = -1 OR veh_14 IS NULL AS BIGINT) + CAST(veh_15 = -1 OR veh_15 IS NULL AS BIGINT) + CAST(veh_16 = -1 OR veh_16 IS NULL AS BIGINT) + CAST(calc_01 = -1 OR calc_01 IS NULL AS BIGINT) + CAST(calc_02 = -1 OR calc_02 IS NULL AS BIGINT) + CAST(calc_03 = -1 OR calc_03 IS NULL AS BIGINT) + CAST(calc_04 = -1 OR calc_04 IS NULL AS BIGINT) + CAST(calc_05 = -1 OR calc_05 IS NULL AS BIGINT) + CAST(calc_06 = -1 OR calc_06 IS NULL AS BIGINT) + CAST(calc_07 = -1 OR calc_07 IS NULL AS BIGINT) + CAST(calc_08 = -1 OR calc_08 IS NULL AS BIGINT) + CAST(calc_09 = -1 OR calc_09 IS NULL AS BIGINT) + CAST(calc_10 = -1 OR calc_10 IS NULL AS BIGINT) + CAST(calc_11 = -1 OR calc_11 IS NULL AS BIGINT) + CAST(calc_12 = -1 OR calc_12 IS NULL AS BIGINT) + CAST(calc_13 = -1 OR calc_13 IS NULL AS BIGINT) + CAST(calc_14 = -1 OR calc_14 IS NULL AS BIGINT) + CAST(calc_15_bin = -1 OR calc_15_bin IS NULL AS BIGINT) + CAST(calc_16_bin = -1 OR calc_16_bin IS NULL AS BIGINT) + CAST(calc_17_bin = -1 OR calc_17_bin IS NULL AS BIGINT) + CAST(calc_18_bin = -1 OR calc_18_bin IS NULL AS BIGINT) + CAST(calc_19_bin = -1 OR calc_19_bin IS NULL AS BIGINT) + CAST(calc_20_bin = -1 OR calc_20_bin IS NULL AS BIGINT)) / (count(*) * 57.0) AS share
FROM policies GROUP BY target
