-- Reading statistics per station, name and month.
WITH j AS (
  SELECT r.station_id, s.name, r.reading,
         regexp_extract(r.day, '^(\d+)-', 1) || '-' || lpad(regexp_extract(r.day, '^\d+-(\d+)-', 1), 2, '0') AS month
  FROM readings r JOIN stations s ON r.station_id = s.station_id)
SELECT station_id, name, month, count(*) AS n, count(reading) AS n_valid,
       min(reading) AS min_reading, max(reading) AS max_reading, avg(reading) AS avg_reading
FROM j GROUP BY station_id, name, month
