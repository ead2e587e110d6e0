"""DuckDB reference SQL for the compaction queries."""

from logwharf.plans.common_sql import DATA_FILES, FILES, STORED_RECORDS, TODAY

_DAYS = f"""{STORED_RECORDS},
days AS (
    SELECT topic, day, max(file_modified_at) FILTER (WHERE layer = 'hourly') AS hourly_at,
           max(file_modified_at) FILTER (WHERE layer = 'daily') AS daily_at,
           coalesce(daily_at IS NULL OR hourly_at > daily_at, false) AS rebuilt
    FROM stored_records GROUP BY topic, day)"""

COMPACTION_PLAN = f"""WITH {DATA_FILES}
SELECT topic, day, count(*) FILTER (WHERE layer = 'hourly') AS source_files,
       max(epoch_us(modified_at) // 1000) FILTER (WHERE layer = 'hourly') AS source_modified_ms,
       max(epoch_us(modified_at) // 1000) FILTER (WHERE layer = 'daily') AS daily_modified_ms,
       CASE WHEN daily_modified_ms IS NULL THEN 'create'
            WHEN source_modified_ms > daily_modified_ms THEN 'redo' ELSE 'skip' END AS action
FROM data_files WHERE {TODAY} - day BETWEEN 0 AND 14 AND NOT regexp_full_match(topic, '.*_test')
GROUP BY topic, day HAVING source_files > 0"""

COMPACTION_FILE_SIZING = f"""WITH {FILES}
SELECT topic, day, count(*) AS input_files, sum(size_bytes)::BIGINT AS input_bytes,
       (CASE WHEN file_count > 0 THEN file_count
             ELSE least(input_bytes // 1610612736 + 1, 24) END)::INT AS output_files,
       coalesce(file_count > 0, false) AS overridden
FROM files LEFT JOIN topic_settings USING (topic) WHERE day IS NOT NULL AND NOT hidden
GROUP BY topic, day, file_count HAVING bool_or(layer = 'hourly')"""

DAILY_COMPACTION_RUN = f"""WITH {_DAYS},
guids AS (SELECT topic, day, header.guid AS guid, count(*) AS copies FROM stored_records GROUP BY ALL)
SELECT topic, day, CASE WHEN daily_at IS NULL THEN 'create' ELSE 'redo' END AS action,
       sum(copies)::BIGINT AS records_in, sum(CASE WHEN guid IS NULL THEN copies ELSE 1 END)::BIGINT AS records_out,
       count(guid) FILTER (WHERE copies > 1) AS repeated_keys
FROM guids JOIN days USING (topic, day) WHERE rebuilt AND {TODAY} - day BETWEEN 0 AND 14 GROUP BY ALL"""

COMPACTION_RESTART_AFTER_CRASH = f"""WITH {_DAYS}
SELECT topic, day, rebuilt,
       count(*) - CASE WHEN rebuilt THEN count(header.guid) - count(DISTINCT header.guid) ELSE 0 END AS records,
       count(DISTINCT header.guid) AS distinct_guids
FROM stored_records JOIN days USING (topic, day) WHERE rebuilt OR layer = 'daily' GROUP BY topic, day, rebuilt"""

CUSTOM_KEY_COMPACTION = """
SELECT folder, sum(copies)::BIGINT AS records_in, count(*) AS records_out,
       count(*) FILTER (WHERE copies > 1) AS repeated_keys, records_in - records_out AS removed
FROM (SELECT coalesce(strftime(l_shipdate, '%Y'), 'undated') AS folder, l_orderkey, l_linenumber, count(*) AS copies
      FROM lineitem GROUP BY ALL)
GROUP BY folder"""

NEWEST_SCHEMA_PER_DAY = f"""WITH {STORED_RECORDS},
marked AS (
    SELECT topic, day, schema_id AS own_id, first_value(file_path) OVER by_age AS newest_file,
           first_value(schema_id) OVER by_age AS newest_id
    FROM stored_records
    WINDOW by_age AS (PARTITION BY topic, day ORDER BY file_modified_at DESC, file_path DESC, schema_id DESC))
SELECT topic, day, newest_file, newest_id AS schema_id, count(DISTINCT own_id)::INT AS versions, count(*) AS records,
       count(*) FILTER (WHERE own_id <> newest_id) AS records_to_convert
FROM marked GROUP BY ALL"""

RECURSIVE_DATA_SCAN = f"""WITH {STORED_RECORDS}
SELECT topic, layer, day, count(*) AS records, count(locale) AS with_locale, min(header.time) AS first_event_ms,
       max(header.time) AS last_event_ms
FROM stored_records GROUP BY ALL"""

MERGED_LAYER_VIEW = f"""WITH {_DAYS}
SELECT topic, day, count(*) FILTER (WHERE layer = 'daily') AS from_daily,
       count(*) FILTER (WHERE layer = 'hourly') AS from_hourly,
       count(DISTINCT header.guid) + count(*) - count(header.guid) AS events,
       count(DISTINCT header.member_id) AS members
FROM stored_records JOIN days USING (topic, day)
WHERE layer = 'daily' OR daily_at IS NULL OR file_modified_at > daily_at GROUP BY ALL"""
