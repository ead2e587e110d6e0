"""Shared views as DuckDB SQL common table expressions (CTEs).

The ``*_sql`` modules define the expected query results independently of the Spark implementation.
"""

TODAY = "DATE '2024-11-05'"

RESUME = """resume AS (
    SELECT topic, partition_id, max(next_offset) AS resume_offset FROM committed_offsets
    WHERE run_name = (SELECT max(run_name) FROM ingest_runs WHERE status = 'succeeded') GROUP BY ALL)"""

KNOWN_TOPICS = """known AS (
    SELECT * FROM topic_settings WHERE payload_format IN ('ad_tsv', 'json')
    OR payload_format IN ('avro', 'avro_json') AND topic IN (SELECT topic FROM schema_versions))"""

_SELECT_PATH_PARTS = """SELECT *, split_part(file_path, '/', 1) AS topic, split_part(file_path, '/', 2) AS layer,
    try_strptime(regexp_extract(file_path, '^[^/]+/(?:hourly|daily)/([0-9]{4}/[0-9]{2}/[0-9]{2})/', 1),
                 '%Y/%m/%d')::DATE AS day,
    regexp_matches(file_path, '(^|/)[._]') AS hidden"""

FILES = f"files AS ({_SELECT_PATH_PARTS} FROM store_files)"

DATA_FILES = f"""{FILES},
data_files AS (SELECT * FROM files WHERE day IS NOT NULL AND NOT hidden AND ends_with(file_path, 'avro'))"""

STORED_RECORDS = f"""stored_records AS (
    SELECT * FROM ({_SELECT_PATH_PARTS} FROM landed_records)
    WHERE day IS NOT NULL AND NOT hidden AND ends_with(file_path, 'avro'))"""
