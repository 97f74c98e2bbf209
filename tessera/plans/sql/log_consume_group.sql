-- checkins messages from the stay-merger group's resume positions.
WITH lc AS (
  SELECT group_id, topic, "partition", committed FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY commit_ts DESC, committed DESC) AS rn
    FROM offset_commits) WHERE rn = 1),
ends AS (SELECT topic, "partition", max("offset") + 1 AS position FROM log_messages GROUP BY 1, 2)
, firsts AS (SELECT "partition", min("offset") AS f FROM log_messages WHERE topic = 'checkins' GROUP BY 1),
starts AS (SELECT fi."partition", coalesce(lc.committed, fi.f) AS start FROM firsts fi
           LEFT JOIN lc ON lc.group_id = 'stay-merger' AND lc.topic = 'checkins' AND lc."partition" = fi."partition")
SELECT m."partition", m."offset", m."timestamp", m."key", m."value"
FROM log_messages m JOIN starts s ON m."partition" = s."partition"
WHERE m.topic = 'checkins' AND m."offset" >= s.start
