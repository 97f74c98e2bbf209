-- Readings with their station names.
SELECT r.station_id, s.name, r.day, r.reading,
       r.station_id || ',' || r.day || ',' || coalesce(CAST(r.reading AS VARCHAR), '') AS record
FROM readings r JOIN stations s ON r.station_id = s.station_id
