-- Messages of the even partitions of payments.
SELECT "partition", "offset", "timestamp", "key", "value" FROM log_messages
WHERE topic = 'payments' AND "partition" % 2 = 0 AND "offset" >= 0
