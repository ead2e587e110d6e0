"""DuckDB reference SQL for the ingest of the ``events`` table."""

CUSTOM_DECODER_INGEST = """
SELECT event_type AS topic, ts::DATE AS day, count(*) AS records, count(DISTINCT user_id) AS users,
       floor(min(epoch_us(ts)) / 1000)::BIGINT AS first_event_ms,
       floor(max(epoch_us(ts)) / 1000)::BIGINT AS last_event_ms
FROM events WHERE ts IS NOT NULL AND event_type <> '' GROUP BY ALL"""
