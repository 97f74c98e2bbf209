-- Latest message per topic and key of checkins and payments; null values delete.
SELECT topic, "key", "value", "partition", "offset", "timestamp" FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "key" ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM log_messages WHERE topic IN ('checkins', 'payments') AND "key" IS NOT NULL)
WHERE rn = 1 AND "value" IS NOT NULL
