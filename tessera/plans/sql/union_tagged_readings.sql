-- Stations and readings tagged by kind.
SELECT station_id, 'station' AS tag, name AS payload FROM stations
UNION ALL
SELECT station_id, 'reading', station_id || ',' || day || ',' || coalesce(CAST(reading AS VARCHAR), '') FROM readings
