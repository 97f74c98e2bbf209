-- End position and the archiver group's latest commit per partition.
WITH lc AS (
  SELECT group_id, topic, "partition", committed FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                 ORDER BY commit_ts DESC, committed DESC) AS rn
    FROM offset_commits) WHERE rn = 1),
ends AS (SELECT topic, "partition", max("offset") + 1 AS position FROM log_messages GROUP BY 1, 2)
SELECT e.topic, e."partition", e.position, lc.committed FROM ends e LEFT JOIN lc ON lc.group_id = 'archiver' AND lc.topic = e.topic AND lc."partition" = e."partition"
