"""DuckDB reference SQL for the offset queries."""

from logwharf.plans.common_sql import KNOWN_TOPICS, RESUME

_BOUNDS = """bounds AS (
    SELECT topic, partition_id, min(msg_offset) AS earliest, max(msg_offset) + 1 AS latest
    FROM log_messages GROUP BY ALL)"""

_PLANNED = f"""{RESUME}, {KNOWN_TOPICS}, {_BOUNDS},
started AS (
    SELECT *, CASE WHEN move_to_latest THEN latest ELSE coalesce(resume_offset, 0) END AS wanted,
           CASE WHEN wanted < earliest OR wanted > latest THEN earliest ELSE wanted END AS start_offset
    FROM bounds JOIN known USING (topic) LEFT JOIN resume USING (topic, partition_id)),
planned AS (
    SELECT topic, partition_id, earliest, latest, start_offset,
           CASE WHEN max_rows BETWEEN 0 AND latest - start_offset THEN start_offset + max_rows ELSE latest END
               AS end_offset,
           CASE WHEN wanted < earliest THEN 'below' WHEN wanted > latest THEN 'above' ELSE 'none' END AS "reset"
    FROM started)"""

TOPIC_DISCOVERY = rf"""WITH {KNOWN_TOPICS}
SELECT topic, count(DISTINCT partition_id) AS partitions, count(*) AS messages,
       CASE WHEN NOT regexp_full_match(
                topic, 'ads[._].*|page_view|web\.access|.*_(query|update|edit|telemetry|events|tmp|log)')
            THEN 'not_allowed'
            WHEN regexp_full_match(topic, '.*_test|profile.*') THEN 'denied'
            WHEN topic NOT IN (SELECT topic FROM known) THEN 'no_decoder' ELSE 'pulled' END AS verdict
FROM log_messages GROUP BY topic"""

PARTITION_OFFSET_BOUNDS = """
SELECT topic, partition_id, min(msg_offset) AS earliest, max(msg_offset) + 1 AS latest,
       arg_max(leader_id, msg_offset) AS leader_id, count(*) AS messages,
       sum(coalesce(octet_length(payload), 0))::BIGINT AS payload_bytes
FROM log_messages GROUP BY ALL"""

RESUME_OFFSETS = f"""WITH {RESUME}
SELECT topic, partition_id, resume_offset, count(*) FILTER (WHERE msg_offset < resume_offset) AS consumed,
       count(msg_offset) - consumed AS waiting,
       CASE WHEN min(msg_offset) > resume_offset THEN min(msg_offset) - resume_offset ELSE 0 END AS expired_offsets
FROM log_messages FULL JOIN resume USING (topic, partition_id) GROUP BY topic, partition_id, resume_offset"""

OFFSET_PLAN = f"WITH {_PLANNED} SELECT * FROM planned"

PLANNED_RANGE_SCAN = f"""WITH {_PLANNED}
SELECT topic, partition_id, msg_offset,
       coalesce(lag(msg_offset + 1) OVER (PARTITION BY topic, partition_id ORDER BY msg_offset), start_offset)
           AS begin_offset,
       msg_offset + 1 AS next_offset, coalesce(octet_length(payload), 0) AS payload_bytes
FROM log_messages JOIN planned USING (topic, partition_id)
WHERE msg_offset >= start_offset AND msg_offset < end_offset"""

TOPIC_BACKLOG_RANKING = f"""WITH {RESUME}, {_BOUNDS},
starts AS (
    SELECT *, CASE WHEN resume_offset BETWEEN earliest AND latest THEN resume_offset ELSE earliest END AS start_offset
    FROM bounds LEFT JOIN resume USING (topic, partition_id)),
pending AS (
    SELECT s.topic, s.partition_id, latest - start_offset AS offsets, count(m.msg_offset) AS messages,
           sum(octet_length(payload)) AS bytes, min(epoch_us(appended_at)) // 1000 AS oldest_ms
    FROM starts s LEFT JOIN log_messages m
      ON m.topic = s.topic AND m.partition_id = s.partition_id AND m.msg_offset >= s.start_offset
    GROUP BY ALL)
SELECT topic, sum(offsets)::BIGINT AS pending_offsets, sum(messages)::BIGINT AS pending_messages,
       coalesce(sum(bytes), 0)::BIGINT AS pending_bytes, min(oldest_ms) AS oldest_pending_ms,
       first(partition_id ORDER BY messages DESC, partition_id) AS largest_partition,
       (row_number() OVER (ORDER BY sum(offsets) DESC, topic))::INT AS backlog_rank
FROM pending GROUP BY topic"""
