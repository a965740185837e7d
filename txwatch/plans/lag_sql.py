"""DuckDB reference query for the job in `lag`."""

HOURLY_BACKLOG = """
WITH messages AS (
    SELECT partition_id, msg_offset, floor(epoch(arrived_at))::BIGINT AS arrived,
           (floor(arrived / 3600)::BIGINT + 1) * 3600 AS hour_end
    FROM transaction_json),
commits AS (FROM offset_commits WHERE next_offset IS NOT NULL),
positions AS (
    SELECT g.consumer_group, h.partition_id, h.hour_end, arg_max(c.next_offset, c.commit_id) AS committed_offset
    FROM (SELECT DISTINCT consumer_group FROM commits) g
    CROSS JOIN (SELECT DISTINCT partition_id, hour_end FROM messages) h
    LEFT JOIN commits c ON c.consumer_group = g.consumer_group AND c.partition_id = h.partition_id
        AND epoch(c.committed_at) < h.hour_end
    GROUP BY ALL)
SELECT p.consumer_group, p.partition_id, p.hour_end, p.committed_offset, count(m.arrived) AS n_behind,
       max(p.hour_end - m.arrived) AS oldest_wait_seconds
FROM positions p
LEFT JOIN messages m ON m.partition_id = p.partition_id AND m.hour_end <= p.hour_end
    AND m.msg_offset >= coalesce(p.committed_offset, m.msg_offset)
GROUP BY ALL"""
