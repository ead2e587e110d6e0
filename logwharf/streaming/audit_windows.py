"""Immutable audit counts, published once when the event-time watermark closes their window.

Spark's built-in windows in append mode drop late rows without reporting which windows they belonged to, but an audit
must account for every message. The watermark and open windows are therefore stored as tables, which each micro-batch
overwrites in the same commit that appends the newly closed windows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from logwharf.formats.dispatch import decode_valid_envelopes
from logwharf.frames import aggregate, create_local_df, pinned, with_columns
from logwharf.functions.clock import MINUTE_MS, date_of, floor_to
from logwharf.functions.messages import APPENDED_MS
from logwharf.functions.paths import segment
from logwharf.functions.sql import literal, struct_of
from logwharf.operators.audit import AUDIT_KEY, with_audit_source
from logwharf.sources.catalog import Catalog
from logwharf.sources.staging import Staging
from logwharf.sources.store import Store
from logwharf.streaming.monitors import AUDIT_COUNTS
from logwharf.streaming.sinks import StoreSink

# Count tables, each stored in a folder of the same name. Every valid message is counted in exactly one.
AHEAD, PENDING, PUBLISHED, LATE = ACCOUNTS = ("ahead", "pending", "published", "late")

_WATERMARK = "watermark"


@dataclass(frozen=True)
class AuditWindows:
    """Tumbling windows of length ``minutes``, per topic and source.

    The watermark lags the maximum event time by ``delay_minutes``. Events dated more than ``lead_minutes`` after their
    arrival count only as ``AHEAD`` and do not advance it, so one source's clock skew cannot close others' windows.
    """

    minutes: int = 10
    delay_minutes: int = 60
    lead_minutes: int = 10

    def start(
        self, messages: DataFrame, sink: StoreSink, catalog: Catalog
    ) -> StreamingQuery:
        """Start a query that counts valid messages. A message is late if an earlier batch closed its window."""

        def write_batch(batch_df: DataFrame, staging: Staging, batch_id: int) -> None:
            self._advance(
                staging,
                with_audit_source(decode_valid_envelopes(batch_df, catalog), catalog),
            )

        return sink.start(messages, write_batch)

    def counts(self, store: Store, *accounts: str) -> DataFrame:
        """Read the given ``ACCOUNTS`` tables. A window is published as one row; late and ahead rows must be summed."""
        return store.read(AUDIT_COUNTS.columns, accounts).selectExpr(
            f"{segment('folder', 1)} AS account", "record.*"
        )

    def balance(self, store: Store) -> DataFrame:
        """Return each non-empty window's ``closed`` flag, total ``messages`` and count per account."""
        account_sums = {
            name: f"sum(IF(account = '{name}', event_count, 0))" for name in ACCOUNTS
        }
        group_keys = [
            *AUDIT_KEY,
            f"{self._is_closed(read_watermark_ms(store))} AS closed",
        ]
        return aggregate(
            self.counts(store, *ACCOUNTS),
            group_keys,
            messages="sum(event_count)",
            **account_sums,
        )

    def _is_closed(self, watermark_ms: int | None) -> str:
        return (
            "FALSE"
            if watermark_ms is None
            else f"(bucket_ms + {self.minutes * MINUTE_MS} <= {watermark_ms}L)"
        )

    def _advance(self, staging: Staging, events_df: DataFrame) -> None:
        store = staging.store
        is_ahead = f"event_ms > {APPENDED_MS} + {self.lead_minutes * MINUTE_MS}"
        windowed_df = with_columns(
            events_df,
            bucket_ms=floor_to("event_ms", self.minutes * MINUTE_MS),
            is_ahead=is_ahead,
        )
        counts_df = pinned(
            aggregate(
                windowed_df,
                [*AUDIT_KEY, "is_ahead"],
                event_count="count(*)",
                last_ms="max(event_ms)",
            )
        )
        old_watermark = read_watermark_ms(store)
        watermark_expr = f"greatest(max(last_ms) - {self.delay_minutes * MINUTE_MS}, {literal(old_watermark)})"
        [new_watermark] = (
            counts_df.filter("NOT is_ahead").selectExpr(watermark_expr).first()
        )

        account = f"CASE WHEN is_ahead THEN '{AHEAD}' WHEN {self._is_closed(old_watermark)} THEN '{LATE}' ELSE '{PENDING}' END"
        combined_df = with_columns(counts_df, account=account).unionByName(
            self.counts(store, PENDING), True
        )
        totals_df = aggregate(
            combined_df, ["account", *AUDIT_KEY], event_count="sum(event_count)"
        )
        should_publish = f"account = '{PENDING}' AND {self._is_closed(new_watermark)}"
        folder_expr = f"IF({should_publish}, '{PUBLISHED}/' || {date_of('bucket_ms')}, account) AS folder"
        staging.write(
            totals_df.selectExpr(
                folder_expr, f"{struct_of([*AUDIT_KEY, 'event_count'])} AS record"
            )
        )
        staging.write(
            create_local_df(
                store.spark,
                [(_WATERMARK, (new_watermark,))],
                "folder string, record struct<ms: bigint>",
            )
        )
        staging.seal(replace=[PENDING, _WATERMARK])


def read_watermark_ms(store: Store) -> int | None:
    """Return the watermark up to which windows are closed, or None if no event has set it yet."""
    row = store.read("ms bigint", [_WATERMARK]).first()
    return row and row.record.ms
