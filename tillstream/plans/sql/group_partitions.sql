-- Each group with the partitions of its topics, its position there and the retained range.
WITH positions AS (
    SELECT group_name, topic, partition_id, arg_max(next_offset, commit_id) AS next_offset
    FROM offset_commits
    GROUP BY ALL
), logs AS (
    SELECT topic, partition_id, min(msg_offset) AS first_offset, max(msg_offset) + 1 AS end_offset
    FROM topic_records
    GROUP BY ALL
)
SELECT group_name, topic, partition_id, next_offset, first_offset, end_offset
FROM (SELECT DISTINCT group_name, topic FROM positions)
JOIN logs USING (topic)
FULL JOIN positions USING (group_name, topic, partition_id)
