-- Lag between the log end and each group's latest commit.
WITH lc AS (
  SELECT group_id, topic, "partition", committed FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY commit_ts DESC, committed DESC) AS rn
    FROM offset_commits) WHERE rn = 1),
ends AS (SELECT topic, "partition", max("offset") + 1 AS position FROM log_messages GROUP BY 1, 2)
SELECT lc.group_id, lc.topic, lc."partition", e.position, lc.committed, e.position - lc.committed AS lag FROM lc JOIN ends e ON lc.topic = e.topic AND lc."partition" = e."partition"
