-- One row per sector with the VFR report's flyable share for every month and hour (NULL where there is no data).
WITH report AS (
    WITH @decoded@,
    @latest@,
    @daylight@,
    @forecasts@,
    @weather@,
    @flags@,
    @roles@,
    @vfr0@,
    @with_taf@,
    @observed@,
    @chosen@
    SELECT sector, month, hour, CAST(count(*) AS BIGINT) AS n,
        CAST(count(*) FILTER (WHERE vfr_label = 'DAY_HEMS_VFR') AS BIGINT) AS DAY_HEMS_VFR,
        CAST(count(*) FILTER (WHERE vfr_label = 'DAY_BELOW_VFR') AS BIGINT) AS DAY_BELOW_VFR,
        CAST(count(*) FILTER (WHERE vfr_label = 'DAY_VFR500') AS BIGINT) AS DAY_VFR500,
        CAST(count(*) FILTER (WHERE vfr_label = 'NIGHT_HEMS_VFR') AS BIGINT) AS NIGHT_HEMS_VFR,
        CAST(count(*) FILTER (WHERE vfr_label = 'NIGHT_BELOW_VFR') AS BIGINT) AS NIGHT_BELOW_VFR,
        CAST(count(*) FILTER (WHERE vfr_label = 'NIGHT_VFR_HEMS_FEW_CLOUD') AS BIGINT) AS NIGHT_VFR_HEMS_FEW_CLOUD,
        CAST(sum(vfr_ok) AS BIGINT) AS n_VFR_OK,
        CAST(sum(vfr_ok) AS DOUBLE) / count(*) AS VFR_OK
    FROM chosen
    GROUP BY sector, month, hour
)
SELECT sector,
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 0) AS "01_00",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 1) AS "01_01",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 2) AS "01_02",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 3) AS "01_03",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 4) AS "01_04",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 5) AS "01_05",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 6) AS "01_06",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 7) AS "01_07",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 8) AS "01_08",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 9) AS "01_09",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 10) AS "01_10",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 11) AS "01_11",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 12) AS "01_12",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 13) AS "01_13",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 14) AS "01_14",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 15) AS "01_15",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 16) AS "01_16",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 17) AS "01_17",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 18) AS "01_18",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 19) AS "01_19",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 20) AS "01_20",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 21) AS "01_21",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 22) AS "01_22",
    max(VFR_OK) FILTER (WHERE month = 1 AND hour = 23) AS "01_23",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 0) AS "02_00",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 1) AS "02_01",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 2) AS "02_02",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 3) AS "02_03",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 4) AS "02_04",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 5) AS "02_05",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 6) AS "02_06",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 7) AS "02_07",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 8) AS "02_08",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 9) AS "02_09",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 10) AS "02_10",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 11) AS "02_11",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 12) AS "02_12",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 13) AS "02_13",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 14) AS "02_14",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 15) AS "02_15",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 16) AS "02_16",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 17) AS "02_17",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 18) AS "02_18",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 19) AS "02_19",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 20) AS "02_20",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 21) AS "02_21",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 22) AS "02_22",
    max(VFR_OK) FILTER (WHERE month = 2 AND hour = 23) AS "02_23",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 0) AS "03_00",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 1) AS "03_01",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 2) AS "03_02",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 3) AS "03_03",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 4) AS "03_04",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 5) AS "03_05",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 6) AS "03_06",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 7) AS "03_07",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 8) AS "03_08",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 9) AS "03_09",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 10) AS "03_10",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 11) AS "03_11",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 12) AS "03_12",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 13) AS "03_13",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 14) AS "03_14",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 15) AS "03_15",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 16) AS "03_16",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 17) AS "03_17",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 18) AS "03_18",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 19) AS "03_19",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 20) AS "03_20",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 21) AS "03_21",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 22) AS "03_22",
    max(VFR_OK) FILTER (WHERE month = 3 AND hour = 23) AS "03_23",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 0) AS "04_00",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 1) AS "04_01",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 2) AS "04_02",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 3) AS "04_03",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 4) AS "04_04",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 5) AS "04_05",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 6) AS "04_06",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 7) AS "04_07",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 8) AS "04_08",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 9) AS "04_09",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 10) AS "04_10",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 11) AS "04_11",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 12) AS "04_12",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 13) AS "04_13",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 14) AS "04_14",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 15) AS "04_15",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 16) AS "04_16",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 17) AS "04_17",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 18) AS "04_18",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 19) AS "04_19",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 20) AS "04_20",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 21) AS "04_21",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 22) AS "04_22",
    max(VFR_OK) FILTER (WHERE month = 4 AND hour = 23) AS "04_23",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 0) AS "05_00",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 1) AS "05_01",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 2) AS "05_02",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 3) AS "05_03",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 4) AS "05_04",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 5) AS "05_05",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 6) AS "05_06",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 7) AS "05_07",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 8) AS "05_08",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 9) AS "05_09",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 10) AS "05_10",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 11) AS "05_11",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 12) AS "05_12",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 13) AS "05_13",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 14) AS "05_14",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 15) AS "05_15",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 16) AS "05_16",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 17) AS "05_17",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 18) AS "05_18",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 19) AS "05_19",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 20) AS "05_20",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 21) AS "05_21",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 22) AS "05_22",
    max(VFR_OK) FILTER (WHERE month = 5 AND hour = 23) AS "05_23",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 0) AS "06_00",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 1) AS "06_01",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 2) AS "06_02",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 3) AS "06_03",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 4) AS "06_04",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 5) AS "06_05",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 6) AS "06_06",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 7) AS "06_07",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 8) AS "06_08",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 9) AS "06_09",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 10) AS "06_10",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 11) AS "06_11",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 12) AS "06_12",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 13) AS "06_13",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 14) AS "06_14",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 15) AS "06_15",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 16) AS "06_16",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 17) AS "06_17",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 18) AS "06_18",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 19) AS "06_19",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 20) AS "06_20",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 21) AS "06_21",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 22) AS "06_22",
    max(VFR_OK) FILTER (WHERE month = 6 AND hour = 23) AS "06_23",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 0) AS "07_00",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 1) AS "07_01",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 2) AS "07_02",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 3) AS "07_03",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 4) AS "07_04",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 5) AS "07_05",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 6) AS "07_06",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 7) AS "07_07",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 8) AS "07_08",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 9) AS "07_09",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 10) AS "07_10",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 11) AS "07_11",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 12) AS "07_12",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 13) AS "07_13",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 14) AS "07_14",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 15) AS "07_15",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 16) AS "07_16",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 17) AS "07_17",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 18) AS "07_18",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 19) AS "07_19",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 20) AS "07_20",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 21) AS "07_21",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 22) AS "07_22",
    max(VFR_OK) FILTER (WHERE month = 7 AND hour = 23) AS "07_23",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 0) AS "08_00",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 1) AS "08_01",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 2) AS "08_02",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 3) AS "08_03",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 4) AS "08_04",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 5) AS "08_05",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 6) AS "08_06",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 7) AS "08_07",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 8) AS "08_08",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 9) AS "08_09",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 10) AS "08_10",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 11) AS "08_11",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 12) AS "08_12",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 13) AS "08_13",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 14) AS "08_14",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 15) AS "08_15",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 16) AS "08_16",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 17) AS "08_17",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 18) AS "08_18",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 19) AS "08_19",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 20) AS "08_20",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 21) AS "08_21",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 22) AS "08_22",
    max(VFR_OK) FILTER (WHERE month = 8 AND hour = 23) AS "08_23",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 0) AS "09_00",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 1) AS "09_01",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 2) AS "09_02",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 3) AS "09_03",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 4) AS "09_04",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 5) AS "09_05",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 6) AS "09_06",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 7) AS "09_07",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 8) AS "09_08",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 9) AS "09_09",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 10) AS "09_10",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 11) AS "09_11",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 12) AS "09_12",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 13) AS "09_13",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 14) AS "09_14",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 15) AS "09_15",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 16) AS "09_16",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 17) AS "09_17",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 18) AS "09_18",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 19) AS "09_19",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 20) AS "09_20",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 21) AS "09_21",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 22) AS "09_22",
    max(VFR_OK) FILTER (WHERE month = 9 AND hour = 23) AS "09_23",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 0) AS "10_00",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 1) AS "10_01",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 2) AS "10_02",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 3) AS "10_03",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 4) AS "10_04",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 5) AS "10_05",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 6) AS "10_06",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 7) AS "10_07",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 8) AS "10_08",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 9) AS "10_09",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 10) AS "10_10",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 11) AS "10_11",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 12) AS "10_12",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 13) AS "10_13",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 14) AS "10_14",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 15) AS "10_15",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 16) AS "10_16",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 17) AS "10_17",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 18) AS "10_18",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 19) AS "10_19",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 20) AS "10_20",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 21) AS "10_21",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 22) AS "10_22",
    max(VFR_OK) FILTER (WHERE month = 10 AND hour = 23) AS "10_23",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 0) AS "11_00",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 1) AS "11_01",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 2) AS "11_02",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 3) AS "11_03",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 4) AS "11_04",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 5) AS "11_05",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 6) AS "11_06",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 7) AS "11_07",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 8) AS "11_08",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 9) AS "11_09",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 10) AS "11_10",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 11) AS "11_11",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 12) AS "11_12",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 13) AS "11_13",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 14) AS "11_14",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 15) AS "11_15",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 16) AS "11_16",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 17) AS "11_17",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 18) AS "11_18",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 19) AS "11_19",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 20) AS "11_20",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 21) AS "11_21",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 22) AS "11_22",
    max(VFR_OK) FILTER (WHERE month = 11 AND hour = 23) AS "11_23",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 0) AS "12_00",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 1) AS "12_01",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 2) AS "12_02",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 3) AS "12_03",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 4) AS "12_04",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 5) AS "12_05",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 6) AS "12_06",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 7) AS "12_07",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 8) AS "12_08",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 9) AS "12_09",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 10) AS "12_10",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 11) AS "12_11",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 12) AS "12_12",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 13) AS "12_13",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 14) AS "12_14",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 15) AS "12_15",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 16) AS "12_16",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 17) AS "12_17",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 18) AS "12_18",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 19) AS "12_19",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 20) AS "12_20",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 21) AS "12_21",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 22) AS "12_22",
    max(VFR_OK) FILTER (WHERE month = 12 AND hour = 23) AS "12_23"
FROM report
GROUP BY sector
