"""DuckDB reference SQL for the output queries."""

from logwharf.plans.common_sql import STORED_RECORDS

CUSTOM_RULE_ROUTING = """
WITH outputs AS (
    SELECT *, CASE WHEN ts IS NULL OR user_id IS NULL THEN 'errors' WHEN user_id = 0 THEN 'testers'
                   WHEN event_type IN ('purchase', 'signup') THEN 'actions'
                   WHEN event_type IN ('click', 'view') THEN 'impressions' ELSE 'remainder' END AS table_name
    FROM events
    UNION ALL
    SELECT *, 'click_copies' FROM events WHERE ts IS NOT NULL AND user_id <> 0 AND event_type = 'click')
SELECT event_id, table_name,
       (CASE WHEN table_name = 'actions' THEN abs(user_id::HUGEINT) % 64 ELSE 0 END)::INT AS bucket
FROM outputs"""

JSON_LINE_EXPORT = f"""WITH {STORED_RECORDS}
SELECT topic, layer, lower(hex(header.guid)) AS guid, header.time AS event_ms, page, entity.kind AS entity_kind, tags,
       cardinality(attrs)::INT AS attr_count
FROM stored_records"""
