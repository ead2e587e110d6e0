"""Decoding logic shared by all payload formats: message validation, event time and source metadata."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame

from logwharf.frames import with_columns_evaluated_once, union_all, with_columns
from logwharf.functions.clock import to_valid_epoch_ms
from logwharf.functions.messages import (
    APPENDED_MS,
    IS_CHECKSUM_VALID,
    PAYLOAD_BYTES,
    MESSAGE_ID_COLUMNS,
)
from logwharf.functions.sql import case_when, identifier, named_struct, is_in
from logwharf.metering import TaskMeter

JointParser = Callable[[DataFrame, Mapping[int, "Decoder"]], DataFrame]

CORRUPT_DETAIL = "'the checksum matches neither the payload nor the key and payload'"

# Columns present on every decoded message, regardless of format.
ENVELOPE_COLUMNS = (
    *MESSAGE_ID_COLUMNS,
    "appended_at",
    "payload_bytes",
    "reason",
    "evidence",
    "event_ms",
    "time_origin",
    "server",
    "service",
)

# Columns a parser may add, and the default SQL expression used for each one it omits.
_PARSE_RESULT_DEFAULTS = {
    "problem": "string(NULL)",
    "failure": "'malformed'",
    "stated_ms": "bigint(NULL)",
    "stated_by": "'field'",
    "server": "string(NULL)",
    "service": "string(NULL)",
}
# Limit the record types per scan to keep rows from getting too wide.
_DECODERS_PER_SCAN = 8


class Decoder(ABC):
    """Base class for decoding messages from topics that share a record type.

    Calling a decoder filters the log to its topics and adds ``record`` and the ``ENVELOPE_COLUMNS``. An invalid
    message never fails the job: it gets a rejection ``reason`` and diagnostic details in ``evidence``.
    When several decoders split a topic, ``share`` is the SQL predicate that selects each one's messages.
    """

    runs_in_python = False
    share = "TRUE"

    def __init__(self, topics: Iterable[str], schema_text: str | None = None):
        """``schema_text`` is the registered Avro schema of the records, if any."""
        self.topics = tuple(topics)
        self.schema_text = schema_text

    @abstractmethod
    def parse(self, messages: DataFrame) -> DataFrame:
        """Parse the bytes in ``body``, adding a ``record`` struct and a ``problem`` column with any decode error.

        Implementations may also add ``failure`` (a more specific reason than 'malformed'), ``stated_ms`` and
        ``stated_by`` (the producer's timestamp and where it was found), ``server`` and ``service``. They must
        preserve every row and column. ``body`` is null for rows from other decoders' topics.
        """

    @property
    def joint_parser(self) -> JointParser | None:
        """An optional function that replaces ``parse`` with a single step for all decoders that share it.

        It receives messages with a decoder index in ``owner``, and the decoders keyed by index. It adds each
        decoder's ``record_column`` instead of ``record``.
        """
        return None

    def metered_parser(self, meter: TaskMeter) -> JointParser | None:
        """Return a ``joint_parser`` that also reports each row to the meter and adds ``read_by``, if supported."""
        return None

    def __call__(self, log: DataFrame) -> DataFrame:
        parsed_df = self.parse(
            _with_checksum_status(log.filter(self.share), self.topics).selectExpr(
                "*", "payload AS body"
            )
        )
        return _with_validation_result(
            parsed_df.selectExpr("*", f"{_parse_result_struct(parsed_df)} AS found")
        )

    def good(self, log: DataFrame) -> DataFrame:
        """Return the messages that have a valid checksum and decode successfully."""
        return self(log).filter("reason IS NULL")

    def intact(self, log: DataFrame) -> DataFrame:
        """Return the messages that have a valid checksum, whether or not they decode."""
        return self(log).filter("reason IS DISTINCT FROM 'corrupt'")


def record_column(number: int) -> str:
    """Return the name of the record column that ``decode_messages`` uses for the decoder at the given index."""
    return f"record_{number}"


def decode_messages(
    log: DataFrame, decoders: Sequence[Decoder], meter: TaskMeter | None = None
) -> DataFrame:
    """Decode messages with one or more decoders, returning the ``ENVELOPE_COLUMNS`` and a record column per decoder.

    JVM decoders and Python decoders are grouped into separate log scans, so only messages that need Python are
    sent to it. Each scan reads only its own topics. Every Python step requires a worker process per task, so
    decoders in a scan that share a ``joint_parser`` run in a single step. If a ``meter`` is given, it runs in that
    same step where possible, and a ``read_by`` column identifies the task that read each message.
    """
    scans = [
        dict(batch)
        for in_python in (True, False)
        for batch in batched(
            (d for d in enumerate(decoders) if d[1].runs_in_python == in_python),
            _DECODERS_PER_SCAN,
        )
    ]
    return union_all(
        (_decode_in_one_scan(log, scan, meter) for scan in scans), fill_missing=True
    )


def _decode_in_one_scan(
    log: DataFrame, decoders: dict[int, Decoder], meter: TaskMeter | None
) -> DataFrame:
    topics = [topic for decoder in decoders.values() for topic in decoder.topics]
    owner_expr = case_when(
        (f"{is_in('topic', decoder.topics)} AND ({decoder.share})", str(i))
        for i, decoder in decoders.items()
    )
    df = _with_checksum_status(log, topics).selectExpr(
        "*", f"{owner_expr} AS owner", "NULL AS found"
    )
    if any(decoder.share != Decoder.share for decoder in decoders.values()):
        df = df.filter("owner IS NOT NULL")
    passthrough_columns = [
        identifier(name) for name in df.columns if name not in ("payload", "found")
    ]
    groups = _group_by_parser(decoders)
    meter_columns = []
    for group in groups:
        in_group = is_in("owner", group)
        parser = group[min(group)].joint_parser or _parse_with_single_decoder
        # A parser may shuffle, so only the last one is guaranteed to run in the tasks that emit the messages.
        if (
            meter
            and group is groups[-1]
            and (metered_parser := group[min(group)].metered_parser(meter))
        ):
            parser = metered_parser
            meter_columns = ["read_by"]
        parsed_df = parser(
            df.selectExpr("*", f"IF({in_group}, payload, NULL) AS body"), group
        )
        df = parsed_df.selectExpr(
            *passthrough_columns,
            *meter_columns,
            # Null out the payload of successfully decoded messages so that later decoders don't copy it.
            f"IF({in_group} AND intact AND payload_bytes > 0 AND problem IS NULL, NULL, payload) AS payload",
            f"IF({in_group}, {_parse_result_struct(parsed_df)}, found) AS found",
            *(
                f"IF(owner = {index}, {record_column(index)}, NULL) AS {record_column(index)}"
                for index in group
            ),
        )
        passthrough_columns += map(record_column, group)
    decoded_df = _with_validation_result(df).selectExpr(
        *ENVELOPE_COLUMNS, *map(record_column, decoders), *meter_columns
    )
    return (
        decoded_df.withColumn("read_by", meter.task_no("topic"))
        if meter and not meter_columns
        else decoded_df
    )


def _group_by_parser(decoders: dict[int, Decoder]) -> list[dict[int, Decoder]]:
    groups = defaultdict(dict)
    for index, decoder in decoders.items():
        groups[decoder.joint_parser or index][index] = decoder
    return list(groups.values())


def _parse_with_single_decoder(
    messages: DataFrame, decoders: Mapping[int, Decoder]
) -> DataFrame:
    [(index, decoder)] = decoders.items()
    return decoder.parse(messages).withColumnRenamed("record", record_column(index))


def _with_checksum_status(log: DataFrame, topics: Sequence[str]) -> DataFrame:
    filtered_df = log.filter(is_in("topic", topics))
    return filtered_df.selectExpr(
        "*", f"{IS_CHECKSUM_VALID} AS intact", f"{PAYLOAD_BYTES} AS payload_bytes"
    )


def _parse_result_struct(parsed_df: DataFrame) -> str:
    columns = parsed_df.columns
    return named_struct(
        {
            name: name if name in columns else default
            for name, default in _PARSE_RESULT_DEFAULTS.items()
        }
    )


def _with_validation_result(df: DataFrame) -> DataFrame:
    validated_df = with_columns_evaluated_once(
        df,
        reason="""CASE WHEN NOT intact THEN 'corrupt' WHEN payload_bytes = 0 THEN 'empty'
                       WHEN found.problem IS NOT NULL THEN found.failure END""",
        usable_ms=to_valid_epoch_ms("found.stated_ms"),
    )
    detail_expr = f"""CASE reason WHEN 'corrupt' THEN {CORRUPT_DETAIL} WHEN 'empty' THEN 'the payload has no bytes'
                             ELSE found.problem END"""
    return with_columns(
        validated_df,
        evidence=f"IF(reason IS NULL, NULL, struct({detail_expr} AS detail, leader_id, checksum, msg_key, payload))",
        event_ms=f"coalesce(usable_ms, {APPENDED_MS})",
        time_origin="IF(usable_ms IS NULL, 'append', found.stated_by)",
        server="coalesce(found.server, 'unknown_server')",
        service="coalesce(found.service, 'unknown_service')",
    )
