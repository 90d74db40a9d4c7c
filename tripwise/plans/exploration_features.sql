-- Window features computed independently: trips by a vehicle-wide window,
-- windows by an interval join of each trip's rows to its grid.
WITH src AS (
  SELECT vin, receiveTime AS clock, collectTime AS tieclock,
    CASE WHEN isnan(vehicleSpeed) THEN NULL ELSE vehicleSpeed END AS vehicleSpeed,
    CASE WHEN isnan(totalMileage) THEN NULL ELSE totalMileage END AS totalMileage,
    CASE WHEN isnan(actGearSt) THEN NULL ELSE actGearSt END AS actGearSt,
    CASE WHEN isnan(battSocAct) THEN NULL ELSE battSocAct END AS battSocAct,
    CASE WHEN isnan(outsideAmbTemp) THEN NULL ELSE outsideAmbTemp END AS outsideAmbTemp,
    CASE WHEN isnan(accMode) THEN NULL ELSE accMode END AS accMode,
    CASE WHEN isnan(driveMode) THEN NULL ELSE driveMode END AS driveMode,
    CASE WHEN isnan(rlTyreTemp) THEN NULL ELSE rlTyreTemp END AS rlTyreTemp,
    CASE WHEN isnan(rlTyrePressure) THEN NULL ELSE rlTyrePressure END AS rlTyrePressure,
    CASE WHEN isnan(rrTyreTemp) THEN NULL ELSE rrTyreTemp END AS rrTyreTemp,
    CASE WHEN isnan(rrTyrePressure) THEN NULL ELSE rrTyrePressure END AS rrTyrePressure,
    CASE WHEN isnan(flTyreTemp) THEN NULL ELSE flTyreTemp END AS flTyreTemp,
    CASE WHEN isnan(flTyrePressure) THEN NULL ELSE flTyrePressure END AS flTyrePressure,
    CASE WHEN isnan(frTyreTemp) THEN NULL ELSE frTyreTemp END AS frTyreTemp,
    CASE WHEN isnan(frTyrePressure) THEN NULL ELSE frTyrePressure END AS frTyrePressure,
    CASE WHEN isnan(accPedalActualPosition) THEN NULL ELSE accPedalActualPosition END AS accPedalActualPosition,
    CASE WHEN isnan(longAcceleration) THEN NULL ELSE longAcceleration END AS longAcceleration,
    CASE WHEN isnan(lateralAcceleration) THEN NULL ELSE lateralAcceleration END AS lateralAcceleration,
    CASE WHEN isnan(actHSRelHum) THEN NULL ELSE actHSRelHum END AS actHSRelHum
  FROM telemetry
),
ordered AS (
  SELECT *, clock - lag(clock) OVER (PARTITION BY vin ORDER BY clock, tieclock) AS gap
  FROM src
),
tripped AS (
  SELECT *, CAST(sum(CASE WHEN gap > 600000 THEN 1 ELSE 0 END)
      OVER (PARTITION BY vin ORDER BY clock, tieclock ROWS UNBOUNDED PRECEDING) AS BIGINT) AS trip_id
  FROM ordered
),
trips AS (
  SELECT vin, trip_id, min(clock) AS t0, max(clock) AS t1, max(vehicleSpeed) AS top
  FROM tripped GROUP BY vin, trip_id
),
grid AS (
  SELECT vin, trip_id, t0, unnest(range(0, (t1 - t0 - 60000) // 10000 + 1)) AS window_idx
  FROM trips
  WHERE top IS DISTINCT FROM 0 AND t1 - t0 >= 60000
),
win AS (
  SELECT g.vin, g.trip_id, g.t0 + g.window_idx * 10000 AS window_start,
    avg(vehicleSpeed) AS avg_speed,
    max(vehicleSpeed) AS max_speed,
    stddev_samp(vehicleSpeed) AS std_speed,
    CASE WHEN last(totalMileage ORDER BY clock, tieclock) - first(totalMileage ORDER BY clock, tieclock) < 0 THEN 0.0 ELSE last(totalMileage ORDER BY clock, tieclock) - first(totalMileage ORDER BY clock, tieclock) END AS mileage_covered,
    avg(actGearSt) AS avg_actGearSt,
    max(actGearSt) AS max_actGearSt,
    stddev_samp(actGearSt) AS std_actGearSt,
    avg(battSocAct) AS avg_SOC,
    avg(outsideAmbTemp) AS avg_outsidetem,
    avg(accMode) AS avg_accmode,
    avg(driveMode) AS avg_driveMode,
    avg(rlTyreTemp) AS avg_rlTyreTemp,
    max(rlTyreTemp) AS max_rlTyreTemp,
    min(rlTyreTemp) AS min_rlTyreTemp,
    avg(rlTyrePressure) AS avg_rlTyrePressure,
    max(rlTyrePressure) AS max_rlTyrePressure,
    min(rlTyrePressure) AS min_rlTyrePressure,
    avg(rrTyreTemp) AS avg_rrTyreTemp,
    max(rrTyreTemp) AS max_rrTyreTemp,
    min(rrTyreTemp) AS min_rrTyreTemp,
    avg(rrTyrePressure) AS avg_rrTyrePressure,
    max(rrTyrePressure) AS max_rrTyrePressure,
    min(rrTyrePressure) AS min_rrTyrePressure,
    avg(flTyreTemp) AS avg_flTyreTemp,
    max(flTyreTemp) AS max_flTyreTemp,
    min(flTyreTemp) AS min_flTyreTemp,
    avg(flTyrePressure) AS avg_flTyrePressure,
    max(flTyrePressure) AS max_flTyrePressure,
    min(flTyrePressure) AS min_flTyrePressure,
    avg(frTyreTemp) AS avg_frTyreTemp,
    max(frTyreTemp) AS max_frTyreTemp,
    min(frTyreTemp) AS min_frTyreTemp,
    avg(frTyrePressure) AS avg_frTyrePressure,
    max(frTyrePressure) AS max_frTyrePressure,
    min(frTyrePressure) AS min_frTyrePressure,
    avg(accPedalActualPosition) AS avg_accpedalAct,
    max(accPedalActualPosition) AS max_accpedalAct,
    stddev_samp(accPedalActualPosition) AS std_accpedalAct,
    avg(longAcceleration) AS avg_longAcceleration,
    stddev_samp(longAcceleration) AS std_longAcceleration,
    avg(lateralAcceleration) AS avg_lateralAcceleration,
    stddev_samp(lateralAcceleration) AS std_lateralAcceleration,
    avg(actHSRelHum) AS avg_actHSRelHum,
    count(*) AS n
  FROM grid g JOIN tripped r
    ON r.vin = g.vin AND r.trip_id = g.trip_id
   AND r.clock >= g.t0 + g.window_idx * 10000 AND r.clock < g.t0 + g.window_idx * 10000 + 60000
  GROUP BY g.vin, g.trip_id, g.t0, g.window_idx
)
SELECT vin, trip_id, window_start, avg_speed, max_speed, std_speed, mileage_covered, avg_actGearSt, max_actGearSt, std_actGearSt, avg_SOC, avg_outsidetem, avg_accmode, avg_driveMode, avg_rlTyreTemp, max_rlTyreTemp, min_rlTyreTemp, avg_rlTyrePressure, max_rlTyrePressure, min_rlTyrePressure, avg_rrTyreTemp, max_rrTyreTemp, min_rrTyreTemp, avg_rrTyrePressure, max_rrTyrePressure, min_rrTyrePressure, avg_flTyreTemp, max_flTyreTemp, min_flTyreTemp, avg_flTyrePressure, max_flTyrePressure, min_flTyrePressure, avg_frTyreTemp, max_frTyreTemp, min_frTyreTemp, avg_frTyrePressure, max_frTyrePressure, min_frTyrePressure, avg_accpedalAct, max_accpedalAct, std_accpedalAct, avg_longAcceleration, std_longAcceleration, avg_lateralAcceleration, std_lateralAcceleration, avg_actHSRelHum
FROM win
WHERE n >= 6 AND avg_speed IS NOT NULL AND max_speed IS NOT NULL AND std_speed IS NOT NULL AND mileage_covered IS NOT NULL AND avg_actGearSt IS NOT NULL AND max_actGearSt IS NOT NULL AND std_actGearSt IS NOT NULL AND avg_SOC IS NOT NULL AND avg_outsidetem IS NOT NULL AND avg_accmode IS NOT NULL AND avg_driveMode IS NOT NULL AND avg_rlTyreTemp IS NOT NULL AND max_rlTyreTemp IS NOT NULL AND min_rlTyreTemp IS NOT NULL AND avg_rlTyrePressure IS NOT NULL AND max_rlTyrePressure IS NOT NULL AND min_rlTyrePressure IS NOT NULL AND avg_rrTyreTemp IS NOT NULL AND max_rrTyreTemp IS NOT NULL AND min_rrTyreTemp IS NOT NULL AND avg_rrTyrePressure IS NOT NULL AND max_rrTyrePressure IS NOT NULL AND min_rrTyrePressure IS NOT NULL AND avg_flTyreTemp IS NOT NULL AND max_flTyreTemp IS NOT NULL AND min_flTyreTemp IS NOT NULL AND avg_flTyrePressure IS NOT NULL AND max_flTyrePressure IS NOT NULL AND min_flTyrePressure IS NOT NULL AND avg_frTyreTemp IS NOT NULL AND max_frTyreTemp IS NOT NULL AND min_frTyreTemp IS NOT NULL AND avg_frTyrePressure IS NOT NULL AND max_frTyrePressure IS NOT NULL AND min_frTyrePressure IS NOT NULL AND avg_accpedalAct IS NOT NULL AND max_accpedalAct IS NOT NULL AND std_accpedalAct IS NOT NULL AND avg_longAcceleration IS NOT NULL AND std_longAcceleration IS NOT NULL AND avg_lateralAcceleration IS NOT NULL AND std_lateralAcceleration IS NOT NULL AND avg_actHSRelHum IS NOT NULL
