"""DuckDB reference SQL for the retention queries."""

from logwharf.plans.common_sql import FILES, STORED_RECORDS, TODAY

_ANCESTORS = f"""{FILES},
ancestors AS (
    SELECT *, array_to_string(string_split(file_path, '/')[1:depth], '/') AS folder
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS depth FROM files) WHERE depth < len(string_split(file_path, '/')))"""

STORAGE_USAGE = f"""WITH {_ANCESTORS}
SELECT folder, depth, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
       count(*) FILTER (WHERE size_bytes < 471859200) AS small_files, max(epoch_us(modified_at)) // 1000 AS newest_ms
FROM ancestors WHERE NOT hidden GROUP BY ALL"""

DAILY_RETENTION_DRY_RUN = f"""WITH {_ANCESTORS},
daily AS (
    SELECT folder, depth, day, size_bytes, coalesce(retention_days, 90) AS retention_days
    FROM ancestors LEFT JOIN topic_settings USING (topic)
    WHERE layer = 'daily' AND depth >= 3 AND topic[1] NOT IN ('.', '_'))
SELECT folder, ['year', 'month', 'day'][depth - 2] AS folder_level, retention_days, count(*) AS files,
       sum(size_bytes)::BIGINT AS total_bytes
FROM daily GROUP BY folder, depth, retention_days
HAVING retention_days >= 0 AND count(*) = count(*) FILTER (WHERE {TODAY} - day >= retention_days)"""

HOURLY_RETENTION_DRY_RUN = f"""WITH {FILES},
due AS (
    SELECT topic, day, bool_or(layer = 'daily') AS has_daily, count(*) FILTER (WHERE layer = 'hourly') AS files,
           (sum(size_bytes) FILTER (WHERE layer = 'hourly'))::BIGINT AS total_bytes
    FROM files WHERE {TODAY} - day BETWEEN 15 AND 30 AND topic[1] NOT IN ('.', '_') GROUP BY ALL)
SELECT topic, day, forced, has_daily, CASE WHEN has_daily OR forced THEN 'delete' ELSE 'blocked' END AS action, files,
       total_bytes
FROM (SELECT *, unnest([false, true]) AS forced FROM due) WHERE files > 0"""

HOURLY_DELETION_LOSS_CHECK = f"""WITH {STORED_RECORDS},
daily AS (SELECT topic, day, header.guid AS event FROM stored_records WHERE layer = 'daily'),
hourly AS (SELECT topic, day, header.guid AS event, file_path FROM stored_records WHERE layer = 'hourly')
SELECT topic, day, lower(hex(event)) AS guid, count(*) AS copies, min(file_path) AS first_file,
       {TODAY} - day BETWEEN 15 AND 30 AS due
FROM hourly SEMI JOIN daily d USING (topic, day) ANTI JOIN daily e USING (topic, day, event)
WHERE event IS NOT NULL GROUP BY topic, day, event"""

DAILY_RETENTION_RUN = f"""WITH {STORED_RECORDS}
SELECT topic, layer, day, layer = 'daily' AND coalesce(retention_days, 90) BETWEEN 0 AND {TODAY} - day AS deleted,
       count(*) AS records_before, CASE WHEN deleted THEN 0 ELSE count(*) END AS records_after
FROM stored_records LEFT JOIN topic_settings USING (topic) GROUP BY topic, layer, day, retention_days"""

HOURLY_RETENTION_RUN = f"""WITH {STORED_RECORDS}
SELECT topic, day,
       CASE WHEN {TODAY} - day NOT BETWEEN 15 AND 30 THEN 'kept'
            WHEN bool_or(layer = 'daily') THEN 'deleted' ELSE 'blocked' END AS action,
       count(*) FILTER (WHERE layer = 'hourly') AS records_before,
       CASE WHEN action = 'deleted' THEN 0 ELSE records_before END AS records_after
FROM stored_records GROUP BY topic, day HAVING records_before > 0"""

RUN_HISTORY_CLEANUP = """
WITH runs AS (
    SELECT run_name, status, file_count + dir_count AS entries,
           run_name IS DISTINCT FROM (SELECT max(run_name) FROM ingest_runs WHERE status = 'succeeded') AS removable
    FROM ingest_runs),
queued AS (
    SELECT *, sum(entries) OVER (ORDER BY removable, status = 'succeeded', run_name DESC) AS left_at_its_turn FROM runs)
SELECT quota::BIGINT AS quota, run_name, entries, removable AND left_at_its_turn > quota AS removed
FROM (SELECT *, unnest([50000, 2000]) AS quota FROM queued)"""

VERSIONED_STORE_UPKEEP = f"""WITH {STORED_RECORDS},
original AS (
    SELECT topic, layer, day, count(*) AS records, count(DISTINCT header.guid) AS distinct_guids
    FROM stored_records GROUP BY ALL),
rebuilt AS (
    SELECT topic, 'daily', day, count(*) - count(header.guid) + count(DISTINCT header.guid), count(DISTINCT header.guid)
    FROM stored_records GROUP BY topic, day
    HAVING max(file_modified_at) FILTER (WHERE layer = 'hourly')
           > coalesce(max(file_modified_at) FILTER (WHERE layer = 'daily'), '-infinity')),
compacted AS (
    SELECT * FROM original o
    WHERE layer = 'hourly' OR NOT EXISTS (SELECT * FROM rebuilt r WHERE r.topic = o.topic AND r.day = o.day)
    UNION ALL SELECT * FROM rebuilt),
readings AS (
    SELECT 'interrupted' AS reading, 1 AS version, * FROM original
    UNION ALL SELECT 'compacted', 2, * FROM compacted
    UNION ALL SELECT 'pinned', 1, * FROM original
    UNION ALL SELECT 'cleaned', 3, * FROM compacted WHERE layer = 'daily' OR {TODAY} - day NOT BETWEEN 15 AND 30)
SELECT reading, topic, layer, day, version, records, distinct_guids FROM readings"""
