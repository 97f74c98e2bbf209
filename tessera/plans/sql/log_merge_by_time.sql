-- app-logs messages positioned by timestamp, partition, offset.
SELECT row_number() OVER (ORDER BY "timestamp", "partition", "offset") AS pos,
       "partition", "offset", "timestamp", "key", "value"
FROM log_messages WHERE topic = 'app-logs'
