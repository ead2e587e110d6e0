"""Pure-Python reference model that loads a folder of tables into lists and validates each message individually."""

import json
import re
import zlib
from collections import defaultdict
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal
from functools import cached_property
from types import SimpleNamespace
from zoneinfo import ZoneInfo

import pyarrow.parquet as pq

from tests.support import plain_avro

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
LOCAL_TIMEZONE = "America/Los_Angeles"
TODAY = date(2024, 11, 5)
HOUR_MS = 3_600_000


def to_ms(timestamp):
    return (timestamp - EPOCH) // timedelta(milliseconds=1)


NOW_MS = to_ms(datetime(2024, 11, 5, 20, tzinfo=UTC))
CUTOFF_MS = NOW_MS - 72 * HOUR_MS
YEAR_3000 = to_ms(datetime(3000, 1, 1, tzinfo=UTC))


def local(ms, zone=LOCAL_TIMEZONE):
    return (EPOCH + timedelta(milliseconds=ms)).astimezone(ZoneInfo(zone))


def local_period(ms, minutes, zone=LOCAL_TIMEZONE):
    """Return the start of the local time window containing ``ms`` as (wall-clock time, epoch milliseconds)."""
    wall_clock = local(ms, zone).replace(tzinfo=UTC)
    start = wall_clock - (wall_clock - EPOCH) % timedelta(minutes=minutes)
    return start, to_ms(start.replace(tzinfo=ZoneInfo(zone), fold=0))


def hour_folder(name, ms, zone=LOCAL_TIMEZONE):
    return f"{name.replace('.', '_')}/hourly/{local(ms, zone):%Y/%m/%d/%H}"


def integer(text, bits=64):
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and plain_avro.fits(int(text), bits)
        else None
    )


def usable(ms):
    return ms if ms is not None and 0 < ms < YEAR_3000 else None


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def strict_loads(text):
    return json.loads(
        text, parse_float=Decimal, parse_constant=lambda name: plain_avro.require(False)
    )


def json_time(value, time_format):
    ms_per_unit = {"unix": 1000, "unix_seconds": 1000, "unix_milliseconds": 1}.get(
        time_format
    )
    if ms_per_unit:
        number = (
            integer(value)
            if isinstance(value, str)
            else int(value) if type(value) in (int, Decimal) else None
        )
        return number and number * ms_per_unit
    try:
        return to_ms(datetime.strptime(value, "[%d/%b/%Y:%H:%M:%S %z]"))
    except (ValueError, TypeError):
        return None


def ad_outputs(message):
    """Return (table, bucket, time) for each output that a valid ad server message is routed to."""
    event, format_version, request, user, _, _, _, instance, _, _, cookies, changed = (
        message.record.split("\t")[:12]
    )
    day_start_ms = message.event_ms // (24 * HOUR_MS) * 24 * HOUR_MS
    if message.origin == "append" or integer(format_version, 32) is None:
        return [("Errors", 0, day_start_ms)]
    if user.strip("".join(map(chr, range(33)))) == "-2":
        return [("Bots", 0, day_start_ms)]
    tables = ["Cookies"] if cookies or changed else []
    tables += {"AdClick": ["Clicks"], "Video": ["Rtb_video"]}.get(event, [])
    if event in (
        "BeaconView",
        "BeaconClick",
        "ExternalUserSegment",
        "ConversionAction",
    ):
        tables.append("Actions")
    elif (
        event in ("AdClick", "AdView", "Video", "AdSelect")
        and instance
        and (request or event != "AdSelect")
    ):
        tables.append("impression_draft")
    else:
        table_by_event = {
            "InteractionTracker": "Interaction_tracker",
            "CookieMatching": "Cookie_matching",
        }
        tables.append(table_by_event.get(event, "Reminder"))
    outputs = []
    for table in tables:
        if table not in ("Cookies", "Actions", "Cookie_matching"):
            outputs.append((table, 0, day_start_ms))
        elif integer(user) is None:
            return [*outputs, ("Errors", 0, day_start_ms)]
        else:
            outputs.append((table, abs(int(user)) % 64, message.event_ms))
    return outputs


def parse_count_entries(content):
    """Parse a count file's entries, defaulting missing numeric fields to 0. Return None if the file is malformed."""

    def parse_fields(node, string_fields, int_fields):
        plain_avro.require(
            isinstance(node, dict)
            and all(isinstance(node.get(name), str) for name in string_fields)
        )
        plain_avro.require(
            all(plain_avro.fits(node.get(name, 0), 64) for name in int_fields)
        )
        return SimpleNamespace(
            **{name: node.get(name, 0) for name in [*string_fields, *int_fields]}
        )

    int_fields = [
        "granularity",
        "startTime",
        "endTime",
        "firstTimestamp",
        "lastTimestamp",
        "errorCount",
    ]
    try:
        document = strict_loads(content or "")
        entries = []
        plain_avro.require(isinstance(document, list))
        for node in document:
            entries.append(parse_fields(node, ["topic"], int_fields))
            plain_avro.require(isinstance(node.get("counts"), dict))
            counts = node["counts"].values()
            entries[-1].tallies = [
                parse_fields(count, ["server", "service"], ["start", "count"])
                for count in counts
            ]
    except ValueError:
        return None
    return entries


class ReferenceModel:
    def __init__(self, folder):
        self.folder = folder
        self.settings = {row.topic: row for row in self.table("topic_settings")}
        versions = sorted(
            self.table("schema_versions"), key=lambda row: row.registered_seq
        )
        self.schemas = {
            (row.topic, row.schema_id): json.loads(row.schema_text) for row in versions
        }
        self.latest_id = {row.topic: row.schema_id for row in versions}

    def table(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    def setting(self, topic, name, default=None):
        value = getattr(self.settings.get(topic), name, None)
        return default if value is None else value

    def latest(self, topic):
        return self.schemas.get((topic, self.latest_id.get(topic)))

    def is_known(self, topic):
        payload_format = self.setting(topic, "payload_format")
        if payload_format in ("avro", "avro_json"):
            return topic in self.latest_id
        return payload_format in ("ad_tsv", "json")

    @cached_property
    def messages(self):
        messages = sorted(
            self.table("log_messages"),
            key=lambda m: (m.topic, m.partition_id, m.msg_offset),
        )
        for m in messages:
            m.partition, m.position = (m.topic, m.partition_id), (
                m.topic,
                m.partition_id,
                m.msg_offset,
            )
            m.key, m.payload = m.msg_key or b"", m.payload or b""
            m.format, m.known = self.setting(m.topic, "payload_format"), self.is_known(
                m.topic
            )
            m.intact = m.checksum in (
                zlib.crc32(m.key + m.payload),
                zlib.crc32(m.payload),
            )
            m.appended_ms = to_ms(m.appended_at)
            is_framed = len(m.payload) >= 5 and m.payload[0] == 0
            m.schema_id = (
                str(int.from_bytes(m.payload[1:5], signed=True)) if is_framed else None
            )
            m.record, m.stated, m.origin, m.source = None, None, "field", (None, None)
            m.reason = "corrupt" if not m.intact else "empty" if not m.payload else None
            if m.known and not m.reason:
                try:
                    m.reason = self._decode(m)
                except ValueError:
                    m.reason = "malformed"
            m.good = m.known and not m.reason
            m.event_ms = usable(m.stated) or m.appended_ms
            m.origin = m.origin if usable(m.stated) else "append"
            m.fresh = m.good and m.event_ms >= CUTOFF_MS
            m.folder = hour_folder(m.topic, m.event_ms)
            default_source = ("unknown_server", "unknown_service")
            m.source = tuple(
                default if name is None else name
                for name, default in zip(m.source, default_source)
            )
            if self.setting(m.topic, "ignore_source"):
                m.source = ("server", "service")
        return messages

    def _decode(self, m):
        if m.format == "ad_tsv":
            plain_avro.require(m.payload.count(b"\t") >= 11)
            m.record = m.payload.decode()
            m.stated = integer(m.record.split("\t")[5])
        elif m.format == "json":
            document = strict_loads(m.payload.decode())
            plain_avro.require(isinstance(document, dict))
            m.record = m.payload.decode()
            raw_timestamp = document.get(
                self.setting(m.topic, "time_field", "timestamp")
            )
            m.stated = json_time(raw_timestamp, self.setting(m.topic, "time_format"))
        elif m.format == "avro_json":
            m.record = plain_avro.from_json(
                strict_loads(m.payload.decode()), self.latest(m.topic)
            )
        elif (m.topic, m.schema_id) not in self.schemas:
            return "unknown_schema" if m.schema_id else "bad_frame"
        else:
            m.record = plain_avro.decode(
                m.payload[5:], self.schemas[m.topic, m.schema_id], self.latest(m.topic)
            )
            m.stated = m.record.get("timestamp")
            if header := m.record.get("header"):
                m.stated, m.origin, m.source = (
                    header["time"],
                    "header",
                    (header["server"], header["service"]),
                )
        return None

    def good(self, *formats):
        return [
            m for m in self.messages if m.good and (not formats or m.format in formats)
        ]

    def intact(self, payload_format):
        return [
            m
            for m in self.messages
            if m.intact and m.known and m.format == payload_format
        ]

    @cached_property
    def partitions(self):
        return group_by(self.messages, lambda m: m.partition)

    @cached_property
    def known_partitions(self):
        return {
            partition: messages
            for partition, messages in self.partitions.items()
            if messages[0].known
        }

    @cached_property
    def resume(self):
        latest_run = max(
            (
                run.run_name
                for run in self.table("ingest_runs")
                if run.status == "succeeded"
            ),
            default=None,
        )
        rows = sorted(
            (
                row
                for row in self.table("committed_offsets")
                if row.run_name == latest_run
            ),
            key=lambda r: r.next_offset,
        )
        return {(row.topic, row.partition_id): row.next_offset for row in rows}

    def start(self, partition, topic_limits=True):
        messages = self.partitions[partition]
        earliest = messages[0].msg_offset
        latest = messages[-1].msg_offset + 1
        requested_offset = (
            latest
            if topic_limits and self.setting(partition[0], "move_to_latest")
            else self.resume.get(partition, 0)
        )
        return requested_offset if earliest <= requested_offset <= latest else earliest

    def next_run(self, partition):
        """Return the messages that the next run will read from a partition."""
        start = self.start(partition)
        limit = self.setting(partition[0], "max_rows", -1)
        planned = [
            m
            for m in self.partitions[partition]
            if m.msg_offset >= start and (limit < 0 or m.msg_offset < start + limit)
        ]
        return read_until_inclusive(planned, lambda m: not m.intact)

    def landed_by_next_run(self, payload_format):
        consumed = [
            m for partition in self.known_partitions for m in self.next_run(partition)
        ]
        return [m for m in consumed if m.fresh and m.format == payload_format]

    @cached_property
    def stored(self):
        records = []
        for record in self.table("landed_records"):
            match = re.fullmatch(
                r"([^/]+)/(hourly|daily)/(\d{4})/(\d\d)/(\d\d)/.*avro", record.file_path
            )
            if match and not any(
                segment.startswith((".", "_"))
                for segment in record.file_path.split("/")
            ):
                try:
                    record.day = date(*map(int, match.groups()[2:]))
                except ValueError:
                    continue
                record.topic, record.layer = match[1], match[2]
                record.guid, record.time = get_guid(record.header), (
                    record.header or {}
                ).get("time")
                records.append(record)
        return records

    @cached_property
    def hourly(self):
        return [record for record in self.stored if record.layer == "hourly"]

    @cached_property
    def entries(self):
        """Entries from all valid count files, ordered by file name."""
        entries = []
        for file in sorted(
            self.table("count_files"), key=lambda row: row.file_name.encode()
        ):
            for entry in parse_count_entries(file.content) or []:
                entry.run_name = file.run_name
                entries.append(entry)
        return entries

    @cached_property
    def tallies(self):
        return [
            SimpleNamespace(run_name=entry.run_name, topic=entry.topic, **vars(count))
            for entry in self.entries
            for count in entry.tallies
        ]


def get_guid(header):
    return header["guid"].hex() if header and header["guid"] is not None else None


def read_until_inclusive(messages, should_stop):
    consumed = []
    for message in messages:
        consumed.append(message)
        if should_stop(message):
            break
    return consumed
