"""DuckDB SQL reference implementations of the audit queries."""

from logwharf.plans.common_sql import STORED_RECORDS

FILE_NAME_AUDIT = rf"""WITH {STORED_RECORDS},
named AS (
    SELECT file_path, count(*) AS records,
           CASE WHEN regexp_matches(file_path, '(\.[0-9]+){{6}}\.[a-z]+$')
                THEN string_split(file_path, '.') END AS parts
    FROM stored_records WHERE layer = 'hourly' GROUP BY file_path)
SELECT file_path, parts[-7]::BIGINT AS leader_id, parts[-6]::BIGINT AS partition_id, parts[-5]::BIGINT AS named_records,
       parts[-4]::BIGINT AS next_offset, records,
       coalesce(['short', 'match', 'excess'][2 + sign(records - named_records)], 'unnamed') AS verdict
FROM named"""

RUN_TIMING_REPORT = """
WITH timed AS (
    SELECT *, epoch_us(finished_at) - epoch_us(started_at) AS run_us,
           epoch_us(started_at) - epoch_us(submitted_at) AS wait_us
    FROM task_reports LEFT JOIN ingest_runs USING (run_name) WHERE finished_at IS NOT NULL)
SELECT run_name, count(*) AS tasks,
       min(run_us) / 1e6 AS min_run_s, sum(run_us)::DOUBLE / count(*) / 1e6 AS mean_run_s,
       max(run_us) / 1e6 AS max_run_s, sum(run_us)::DOUBLE / count(*) / nullif(max(run_us), 0) AS skew,
       min(wait_us) / 1e6 AS min_wait_s, sum(wait_us)::DOUBLE / count(*) / 1e6 AS mean_wait_s,
       max(wait_us) / 1e6 AS max_wait_s,
       coalesce(sum(request_ms), 0) * 1e3 / nullif(sum(run_us), 0) AS request_share,
       coalesce(sum(decode_ms), 0) * 1e3 / nullif(sum(run_us), 0) AS decode_share,
       coalesce(sum(output_ms), 0) * 1e3 / nullif(sum(run_us), 0) AS output_share,
       1 - request_share - decode_share - output_share AS other_share,
       (coalesce(sum(bytes_read), 0) // 1048576)::BIGINT AS mb_read
FROM timed GROUP BY run_name"""
