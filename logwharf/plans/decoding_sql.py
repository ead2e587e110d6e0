"""DuckDB reference SQL for the contents of a content-addressed schema registry."""

SCHEMA_REGISTRATION = """
SELECT topic, sha1(schema_text) AS content_id, count(*) AS registrations, min(registered_seq) AS first_seq,
       max(registered_seq) AS last_seq,
       max(registered_seq) IN (SELECT max(registered_seq) FROM schema_versions GROUP BY topic) AS is_latest, schema_text
FROM schema_versions GROUP BY topic, schema_text"""
