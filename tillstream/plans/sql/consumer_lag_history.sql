WITH ends AS (
    SELECT commit_id, max(msg_offset) + 1 AS end_offset
    FROM offset_commits JOIN topic_records USING (topic, partition_id)
    WHERE msg_time <= committed_at
    GROUP BY commit_id
)
SELECT commit_id, group_name, topic, partition_id, next_offset, end_offset,
    end_offset - next_offset AS lag,
    coalesce(next_offset < lag(next_offset) OVER by_commit, false) AS rewound
FROM offset_commits LEFT JOIN ends USING (commit_id)
WINDOW by_commit AS (PARTITION BY group_name, topic, partition_id ORDER BY commit_id)
