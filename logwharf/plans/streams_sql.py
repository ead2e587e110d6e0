"""DuckDB reference SQL for the final state of the streaming output tables."""

from logwharf.plans.common_sql import DATA_FILES, RESUME

STREAM_OFFSET_PROGRESS = f"""WITH {RESUME}
SELECT topic, partition_id, max(msg_offset) + 1 AS next_offset, count(*) AS messages,
       arg_max(epoch_us(appended_at) // 1000, msg_offset) AS last_appended_ms,
       count(*) - count(*) FILTER (WHERE msg_offset < resume_offset) AS lag_messages
FROM log_messages LEFT JOIN resume USING (topic, partition_id) GROUP BY ALL"""

STREAM_COMPACTION_TRIGGER = f"""WITH {DATA_FILES},
layers AS (SELECT topic, day, layer, count(*) AS files, max(modified_at) AS newest FROM data_files GROUP BY ALL)
SELECT h.topic, h.day, CASE WHEN d.newest IS NULL THEN 'create' ELSE 'redo' END AS action, h.files AS hourly_files,
       epoch_us(h.newest) // 1000 AS newest_hourly_ms
FROM layers h LEFT JOIN layers d ON d.layer = 'daily' AND d.topic = h.topic AND d.day = h.day
WHERE h.layer = 'hourly' AND (d.newest IS NULL OR h.newest > d.newest)"""
