"""Expected rows for each query, computed by brute force from a ``ReferenceModel``. Function names match query names."""

import json
import math
import re
import zlib
from collections import Counter
from contextlib import suppress
from datetime import datetime, timedelta
from fractions import Fraction
from functools import partial
from zoneinfo import available_timezones

from tests.support import plain_avro
from tests.support.model import (
    CUTOFF_MS,
    HOUR_MS,
    LOCAL_TIMEZONE,
    NOW_MS,
    TODAY,
    ad_outputs,
    group_by,
    get_guid,
    hour_folder,
    integer,
    json_time,
    local,
    local_period,
    read_until_inclusive,
    strict_loads,
    to_ms,
    usable,
)

TEN_MINUTES_MS = 600_000


def _event_time_range(messages):
    return min(m.event_ms for m in messages), max(m.event_ms for m in messages)


def _total_payload_bytes(messages):
    return sum(len(m.payload) for m in messages)


def _pairs(attrs):
    return (
        None
        if attrs is None
        else sorted((f"{key}={value}" for key, value in attrs.items()), key=str.encode)
    )


def _group_routed_messages(messages, key):
    """Group messages by ``key(message, table, bucket, time_ms)``, including each message once per routed output."""
    groups = group_by(
        [(m, *output) for m in messages for output in ad_outputs(m)],
        lambda output: key(*output),
    )
    return {
        group_key: [output[0] for output in outputs]
        for group_key, outputs in groups.items()
    }.items()


def _group_by_audit_key(messages):
    return group_by(
        messages,
        lambda m: (m.topic, *m.source, m.event_ms // TEN_MINUTES_MS * TEN_MINUTES_MS),
    ).items()


def _read_first_window(messages):
    start = next((m.event_ms for m in messages if m.fresh), None)
    return start, read_until_inclusive(
        messages, lambda m: m.fresh and m.event_ms > start + HOUR_MS
    )


def ad_log_ingest_run(model):
    groups = _group_routed_messages(
        model.landed_by_next_run("ad_tsv"),
        lambda m, table, bucket, ms: (hour_folder(table, ms), bucket, table),
    )
    return [
        (*key, len(group), _total_payload_bytes(group), *_event_time_range(group))
        for key, group in groups
    ]


def json_ingest_run(model):
    return [(m.folder, m.event_ms, m.record) for m in model.landed_by_next_run("json")]


def avro_ingest_run(model):
    fields = ("page", "duration_ms", "locale", "reading")
    landed = model.landed_by_next_run("avro")
    return [
        (
            m.folder,
            m.event_ms,
            get_guid(m.record.get("header")),
            *map(m.record.get, fields),
        )
        for m in landed
    ]


def avro_json_ingest_run(model):
    landed = model.landed_by_next_run("avro_json")
    return [
        (
            m.folder,
            m.event_ms,
            *map(m.record.get, ("id", "name", "note")),
            len(m.record["attrs"]),
        )
        for m in landed
    ]


def first_ingest_run(model):
    for partition, messages in model.known_partitions.items():
        batch = read_until_inclusive(messages, lambda m: not m.intact)
        counts = (
            sum(m.good for m in batch),
            sum(m.intact and not m.good for m in batch),
            int(not batch[-1].intact),
        )
        yield *partition, batch[0].msg_offset, batch[-1].msg_offset + 1, *counts, len(
            messages
        ) - len(batch)


def ingest_restart_after_crash(model):
    for partition, messages in model.known_partitions.items():
        batch = [
            m
            for m in messages
            if m.msg_offset >= model.start(partition, topic_limits=False)
        ]
        valid_count = sum(m.good for m in batch)
        yield *partition, valid_count, valid_count, len(batch) - valid_count, messages[
            -1
        ].msg_offset + 1, 0


def _allocate_oldest_hours(partitions, next_offsets, size):
    """Return each partition's backlog in offsets.

    If the total exceeds ``size``, count only the oldest hours that fit, always including at least one hour.
    """
    backlog = {
        partition: partitions[partition][-1].msg_offset + 1 - start
        for partition, start in next_offsets.items()
    }
    if sum(backlog.values()) <= size:
        return backlog
    offset_ranges = [
        (
            hour,
            partition,
            range(max(segment[0].msg_offset, start), segment[-1].msg_offset + 1),
        )
        for partition, start in next_offsets.items()
        for hour, segment in group_by(
            partitions[partition], lambda m: m.appended_ms // HOUR_MS
        ).items()
        if segment[-1].msg_offset >= start
    ]
    allocated = Counter()
    for _, hour_ranges in sorted(
        group_by(offset_ranges, lambda offset_range: offset_range[0]).items()
    ):
        size -= sum(len(offsets) for *_, offsets in hour_ranges)
        if size >= 0 or not allocated:
            allocated |= {
                partition: offsets.stop - next_offsets[partition]
                for _, partition, offsets in hour_ranges
            }
    return allocated


def action_cookie_join(model):
    outputs = [
        (m, m.record.split("\t"), *output[:2])
        for m in model.good("ad_tsv")
        for output in ad_outputs(m)
    ]
    by_user = group_by(
        (output for output in outputs if output[2] == "Cookies"),
        lambda output: int(output[1][3]),
    )
    for m, fields, _, bucket in (
        output for output in outputs if output[2] == "Actions"
    ):
        user, dt = int(fields[3]), local(m.event_ms)
        earlier = [
            (c.event_ms, c.position, *cols[10:12])
            for c, cols, *_ in by_user[user]
            if c.event_ms <= m.event_ms
        ]
        cookie_ms, _, *cookies = max(earlier, default=[None] * 4)
        yield *m.position, user, bucket, fields[
            0
        ], m.event_ms, dt.date(), dt.hour, cookie_ms, *cookies, len(earlier)


def log_offset_index(model):
    for partition, messages in model.partitions.items():
        earliest = messages[0].msg_offset
        latest = messages[-1].msg_offset + 1
        segments, width = group_by(
            messages, lambda m: m.appended_ms // HOUR_MS * HOUR_MS
        ), -(-(latest - earliest) // 10)
        for slice_no, start in enumerate(range(earliest, latest, width)):
            end = min(start + width, latest)
            hours = [
                hour
                for hour, seg in segments.items()
                if seg[0].msg_offset < end and seg[-1].msg_offset >= start
            ]
            payload_sizes = [
                len(m.payload) for m in messages if start <= m.msg_offset < end
            ]
            recent_count = sum(hour >= NOW_MS - 24 * HOUR_MS for hour in hours)
            yield *partition, slice_no, start, end, len(hours), recent_count, len(
                payload_sizes
            ), sum(payload_sizes)


def time_boxed_pull(model):
    partitions = model.known_partitions
    next_offsets = {
        partition: model.start(partition, topic_limits=False)
        for partition in partitions
    }
    for slice_size in (64, 256):
        backlog = _allocate_oldest_hours(partitions, next_offsets, slice_size)
        for partition in filter(backlog.get, backlog):
            first_unread = next(
                m.msg_offset
                for m in partitions[partition]
                if m.msg_offset >= next_offsets[partition]
            )
            quota = min(
                backlog[partition],
                math.ceil(
                    Fraction(backlog[partition] * slice_size, sum(backlog.values()))
                ),
            )
            next_offsets[partition] = max(first_unread, next_offsets[partition] + quota)
    for partition, messages in partitions.items():
        start, end = (
            model.start(partition, topic_limits=False),
            messages[-1].msg_offset + 1,
        )
        for run_no, stop in enumerate([next_offsets[partition], end], start=1):
            batch = [m for m in messages if start <= m.msg_offset < stop]
            next_offset = batch[-1].msg_offset + 1 if batch else stop
            yield *partition, run_no, start, end, len(batch), sum(
                m.good for m in batch
            ), next_offset, end - next_offset
            start = next_offset


def audited_ingest_run(model):
    for topic, messages in group_by(
        (m for m in model.messages if m.known), lambda m: m.topic
    ).items():
        landed = [m for m in messages if m.fresh]
        buckets = [key[-1] for key, _ in _group_by_audit_key(landed)]
        error_counts = sum(not m.intact for m in messages), sum(
            m.intact and not m.good for m in messages
        )
        bucket_range = min(buckets, default=None), max(buckets, default=None)
        yield topic, len(landed), len(buckets), len(landed), *bucket_range, sum(
            error_counts
        ), *error_counts


def _parse_time_strict(text, shape, pattern):
    """Parse ``text`` to epoch milliseconds.

    Return None unless it matches the ``shape`` regex and round-trips through ``pattern``, ignoring the UTC offset.
    """
    with suppress(ValueError):
        if isinstance(text, str) and re.fullmatch(shape, text, re.ASCII):
            parsed = datetime.strptime(text, pattern)
            return (
                to_ms(parsed)
                if text.startswith(parsed.strftime(pattern.partition("%z")[0]))
                else None
            )
    return None


def time_format_preflight(model):
    parsers = [
        *(
            partial(json_time, time_format=unit)
            for unit in ("unix_seconds", "unix_milliseconds")
        ),
        partial(
            _parse_time_strict,
            shape=r".* [+-]\d{4}\]",
            pattern="[%d/%b/%Y:%H:%M:%S %z]",
        ),
        partial(
            _parse_time_strict,
            shape=r".* [+-]\d{4}",
            pattern="%a, %d %b %Y %H:%M:%S %z",
        ),
        partial(
            _parse_time_strict,
            shape=r".{19}(Z|[+-]\d\d:\d\d)",
            pattern="%Y-%m-%dT%H:%M:%S%z",
        ),
        None,
    ]
    for topic, messages in group_by(model.good("json"), lambda m: m.topic).items():
        raw_times = [
            strict_loads(m.record).get(model.setting(topic, "time_field", "timestamp"))
            for m in messages
        ]
        rows = []
        for candidate, parse in enumerate(parsers, start=1):
            pairs = [
                (ms, m.appended_ms)
                for m, raw in zip(messages, raw_times)
                if parse and (ms := usable(parse(raw)))
            ]
            times = [ms for ms, _ in pairs]
            plausible = sum(abs(ms - arrival) <= 72 * HOUR_MS for ms, arrival in pairs)
            time_range = min(times, default=None), max(times, default=None)
            rows.append(
                (
                    topic,
                    candidate,
                    bool(parse),
                    len(messages),
                    len(times),
                    *time_range,
                    plausible,
                )
            )
        best = max(rows, key=lambda row: row[-1])
        yield from ((*row, row is best and row[-1] > 0) for row in rows)


def json_time_pattern_ingest(model):
    for m in model.good("json"):
        parsed_ms = m.stated
        if m.topic == "web.access":
            text = strict_loads(m.record).get(
                model.setting(m.topic, "time_field", "timestamp")
            )
            parsed_ms = None
            if isinstance(text, str) and re.fullmatch(
                r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)", text
            ):
                with suppress(ValueError):
                    parsed_ms = to_ms(datetime.strptime(text, "%Y-%m-%dT%H:%M:%S%z"))
        event_ms = usable(parsed_ms) or m.appended_ms
        yield *m.position, hour_folder(m.topic, event_ms), event_ms, usable(
            parsed_ms
        ) is not None


def hour_readiness_report(model):
    start_offsets = {
        partition: model.start(partition, topic_limits=False)
        for partition in model.partitions
    }
    for folder, messages in group_by(model.good(), lambda m: m.folder).items():
        pending = [m for m in messages if m.msg_offset >= start_offsets[m.partition]]
        consumed = len(messages) - len(pending)
        last_pending_ms = max((m.appended_ms for m in pending), default=None)
        is_ready = consumed >= 99 * len(pending) and all(
            m.event_ms < NOW_MS for m in messages
        )
        yield folder, consumed, len(pending), len(
            {m.partition for m in pending}
        ), last_pending_ms, is_ready


def _decode_shipments(model):
    """Yield ``(message, record)`` for each shipment message with a valid checksum.

    The record is resolved to the latest schema, or is None if decoding fails.
    """
    versions = sorted(
        model.table("evolving_schemas"), key=lambda row: row.registered_seq
    )
    schemas = {
        (row.topic, int(row.schema_id)): plain_avro.inline_named_types(
            json.loads(row.schema_text)
        )
        for row in versions
    }
    latest_schemas = {
        row.topic: schemas[row.topic, int(row.schema_id)] for row in versions
    }
    for m in model.table("evolving_messages"):
        payload = m.payload or b""
        if m.checksum not in (
            zlib.crc32(payload),
            zlib.crc32((m.msg_key or b"") + payload),
        ):
            continue
        try:
            plain_avro.require(len(payload) >= 5 and payload[0] == 0)
            writer_schema = schemas[m.topic, int.from_bytes(payload[1:5], signed=True)]
            yield m, plain_avro.decode(
                payload[5:], writer_schema, latest_schemas[m.topic]
            )
        except (KeyError, ValueError):
            yield m, None


def _flatten_shipment(record):
    measures = [
        record["measure"] if type(record["measure"]) is branch else None
        for branch in (int, float, str)
    ]
    dest = record["destination"]
    dest_fields = (
        (dest.name, dest["city"])
        if isinstance(dest, dict)
        else (None if dest is None else "string", None)
    )
    extras = {
        key: value if isinstance(value, str) else json.dumps(value)
        for key, value in record["extras"].items()
    }
    stops = [f"{stop['site']}:{stop['status']}" for stop in record["stops"]]
    return (
        record["recipient"],
        record["status"],
        *measures,
        *dest_fields,
        stops,
        _pairs(extras),
    )


def avro_schema_evolution(model):
    for m, record in _decode_shipments(model):
        values = (
            [record["shipment_id"], *_flatten_shipment(record)]
            if record
            else [None] * 10
        )
        yield m.topic, m.partition_id, m.msg_offset, bool(record), *values


def mixed_version_compaction(model):
    def dedup_key(pair):
        m, r = pair
        return (
            m.topic,
            local(usable(r.get("timestamp")) or to_ms(m.appended_at)).date(),
            r["shipment_id"],
        )

    for key, versions in group_by(
        (pair for pair in _decode_shipments(model) if pair[1]), dedup_key
    ).items():
        _, r = max(
            versions, key=lambda pair: (pair[0].partition_id, pair[0].msg_offset)
        )
        *fields, stops, extras = _flatten_shipment(r)
        dest = r["destination"]
        dest_fields = (
            (dest.get("zip"), dest.get("slot"), None)
            if isinstance(dest, dict)
            else (None, None, dest)
        )
        yield *key, len(versions), *fields, *dest_fields, stops, [
            stop.get("minutes") for stop in r["stops"]
        ], extras


def per_topic_key_compaction(model):
    def has_field(schema, outer, inner):
        branches = (
            branch
            for field in schema["fields"]
            if field["name"] == outer
            for branch in field["type"]
        )
        return any(
            field["name"] == inner
            for branch in branches
            if branch != "null"
            for field in branch["fields"]
        )

    guid = ("header", "guid")
    member = ("header", "member_id")
    time = ("header", "time")
    kind = ("entity", "kind")
    for (topic, day), records in group_by(
        model.hourly, lambda record: (record.topic, record.day)
    ).items():
        key = {
            "search_query": [member, time],
            "feed_update": [guid, kind],
            "profile_edit": [],
        }.get(topic, [guid])
        latest_file = max(
            (record.file_modified_at, record.file_path, record.schema_id)
            for record in records
        )
        schema = model.schemas.get(
            (topic, "404" if topic == "page_view_test" else latest_file[-1])
        )
        if not schema or not all(has_field(schema, *path) for path in key):
            yield topic, day, "bad_key" if schema else "unknown_schema", len(
                records
            ), 0, 0
            continue
        counts = Counter(
            tuple((vars(record)[outer] or {}).get(inner) for outer, inner in key)
            for record in records
        )
        null_key_count = counts.pop((None,) * len(key), 0)
        yield topic, day, "compacted", len(records), null_key_count + len(counts), sum(
            n > 1 for n in counts.values()
        )


def repeated_upkeep_run(model):
    for (topic, day), records in group_by(
        model.hourly, lambda record: (record.topic, record.day)
    ).items():
        batches = {zlib.crc32(r.file_path.encode()) % 3 for r in records}
        is_expired = 15 <= (TODAY - day).days <= 30
        first_retention = (
            "kept" if not is_expired else "blocked" if 2 in batches else "deleted"
        )
        counts = (
            0 if is_expired else len(records),
            len(records),
            len({record.guid for record in records} - {None}),
        )
        yield topic, day, f"{topic}/merged/{day:%Y/%m/%d}", len(
            batches
        ), first_retention, *counts


def per_topic_partitioning(model):
    counts, zones = Counter(), available_timezones()
    for m in model.good():
        minutes = model.setting(m.topic, "partition_minutes", 0)
        zone = model.setting(m.topic, "time_zone")
        zone = zone if zone in zones else LOCAL_TIMEZONE
        _, bucket_ms = local_period(m.event_ms, minutes if minutes > 0 else 60, zone)
        counts[m.topic, bucket_ms, hour_folder(m.topic, bucket_ms, zone)] += 1
    return [(*key, count) for key, count in counts.items()]


def quarantine_replay(model):
    messages_by_position = {m.position: m for m in model.messages}
    for position, reports in group_by(
        model.table("error_records"), lambda e: (e.topic, e.partition_id, e.msg_offset)
    ).items():
        m = messages_by_position.get(position)
        outcome = (
            ("gone", None)
            if m is None
            else ("recovered", m.folder) if m.good else ("still_bad", None)
        )
        yield *position, len(reports), max(
            report.run_name for report in reports
        ), *outcome


def rewind_backfill(model):
    moves = [
        (hour_folder(m.topic, m.appended_ms), m.folder) for m in model.good("json")
    ]
    before = Counter(old for old, _ in moves)
    after = Counter(new for _, new in moves)
    moved_in = Counter(new for old, new in moves if old != new)
    return [
        (folder, before[folder], after[folder], moved_in[folder])
        for folder in {*before, *after}
    ]


def backfill_day_moves(model):
    def day_folder(message, ms):
        return hour_folder(message.topic, ms)[:-3].replace("/hourly/", "/daily/")

    moves = [
        (day_folder(m, m.appended_ms), day_folder(m, m.event_ms))
        for m in model.good("json")
    ]
    before = Counter(old for old, _ in moves)
    after = Counter(new for _, new in moves)
    moved_out = Counter(old for old, new in moves if old != new)
    return [
        (folder, before[folder], moved_out[folder], after[folder])
        for folder in {*before, *after}
    ]


def offset_commit_merge(model):
    for partition in {*model.known_partitions, *model.resume}:
        previous_offset = model.resume.get(partition)
        if partition not in model.known_partitions:
            yield *partition, previous_offset, previous_offset, "carried"
        elif batch := model.next_run(partition):
            yield *partition, previous_offset, batch[-1].msg_offset + 1, "read"
        else:
            latest = model.partitions[partition][-1].msg_offset + 1
            cap = model.setting(partition[0], "max_rows", -1)
            yield *partition, previous_offset, (
                latest if cap < 0 else min(latest, model.start(partition) + cap)
            ), "planned"


def pull_hours_window(model):
    for partition, messages in model.known_partitions.items():
        start, batch = _read_first_window(messages)
        yield (
            *partition,
            start,
            len(batch),
            sum(m.fresh for m in batch),
            batch[-1].msg_offset + 1,
            len(messages) - len(batch),
        )


def checksum_stop_scan(model):
    for partition, messages in model.partitions.items():
        batch = read_until_inclusive(messages, lambda m: not m.intact)
        last = batch[-1]
        accepted = sum(m.intact for m in batch)
        corrupt = sum(not m.intact for m in messages)
        first_corrupt_offset = None if last.intact else last.msg_offset
        yield *partition, first_corrupt_offset, accepted, last.msg_offset + 1, len(
            messages
        ) - len(batch), corrupt


def open_file_capped_pull(model):
    for partition, messages in model.partitions.items():
        for limit in (1300, 100) if messages[0].format == "ad_tsv" else ():
            open_files, read_count = set(), 0
            while read_count < len(messages) and len(open_files) < limit:
                outputs = (
                    ad_outputs(messages[read_count])
                    if messages[read_count].good
                    else []
                )
                open_files |= {
                    (bucket, hour_folder(table, ms)) for table, bucket, ms in outputs
                }
                read_count += 1
            yield *partition, limit, read_count, len(open_files), messages[
                read_count - 1
            ].msg_offset + 1


def old_record_skip(model):
    for partition, messages in model.known_partitions.items():
        fresh_ms, stale = [m.event_ms for m in messages if m.fresh], [
            m for m in messages if m.good and not m.fresh
        ]
        late = sum(m.appended_ms >= CUTOFF_MS for m in stale)
        yield *partition, len(fresh_ms), len(stale), late, min(
            fresh_ms, default=None
        ), messages[-1].msg_offset + 1


def catch_up_by_pull_hours(model):
    for partition, unread in model.known_partitions.items():
        run_no = 0
        while unread:
            start, batch = _read_first_window(unread)
            run_no, unread = run_no + 1, unread[len(batch) :]
            offsets = batch[0].msg_offset, batch[-1].msg_offset + 1
            yield *partition, run_no, start, *offsets, len(batch), sum(
                m.fresh for m in batch
            )


def catch_up_by_row_cap(model):
    for partition, messages in model.partitions.items():
        cap = max(model.setting(partition[0], "max_rows", 0), 0) or 1000
        runs = []
        for m in messages:
            if (
                not runs
                or not runs[-1][-1].intact
                or m.msg_offset >= runs[-1][0].msg_offset + cap
            ):
                runs.append([])
            runs[-1].append(m)
        for run_no, batch in enumerate(runs, start=1):
            offsets = batch[0].msg_offset, batch[-1].msg_offset + 1
            yield *partition, run_no, *offsets, len(batch), _total_payload_bytes(
                batch
            ), not batch[-1].intact


def json_event_time_decode(model):
    for m in model.intact("json"):
        time_source = "fallback" if m.origin == "append" else "stated"
        yield *m.position, *(
            (time_source, m.event_ms) if m.good else ("undecodable", None)
        )


def framed_avro_decode(model):
    for m in model.good("avro"):
        header = m.record.get("header") or {}
        entity = m.record.get("entity") or {}
        nested_fields = (
            header.get("member_id"),
            get_guid(header),
            entity.get("kind"),
            entity.get("id"),
        )
        collection_fields = m.record.get("tags"), _pairs(m.record.get("attrs"))
        scalar_fields = map(m.record.get, ("duration_ms", "locale", "name", "reading"))
        yield *m.position, m.schema_id, *nested_fields, m.record.get(
            "page"
        ), *collection_fields, *scalar_fields


def avro_json_decode(model):
    for m in model.intact("avro_json"):
        record = m.record or {}
        yield *m.position, m.good, *map(record.get, ("id", "name", "note")), _pairs(
            record.get("attrs")
        )


def tab_separated_decode(model):
    for m in model.intact("ad_tsv"):
        text = m.payload.decode(errors="ignore")
        fields = text.split("\t") if text.encode() == m.payload else []
        if len(fields) < 6 or None in (integer(fields[3]), integer(fields[5])):
            yield *m.position, None, None, None
            continue
        time = int(fields[5])
        bucket = abs(int(fields[3])) % 64
        group = f"topic_{time % 10 if time >= 0 else -(-time % 10)}"
        yield *m.position, group, bucket, f"{group}\t{fields[5]}\t{bucket}\t{text}"


def ad_log_decode(model):
    for m in model.good("ad_tsv"):
        f = m.record.split("\t")
        is_test = f[3].strip("".join(map(chr, range(33)))) == "-2"
        yield *m.position, f[0], integer(f[1], 32), f[2], integer(f[3]), f[4], usable(
            integer(f[5])
        ), *f[6:12], is_test


def framed_avro_encode(model):
    for record in model.stored:
        try:
            body = plain_avro.encode(
                vars(record), model.schemas[record.topic, record.schema_id]
            )
            payload = b"\0" + int(record.schema_id).to_bytes(4, signed=True) + body
        except (KeyError, ValueError):
            payload = None
        yield record.file_path, record.schema_id, payload


def source_stamping(model):
    return [(*m.position, m.event_ms, m.origin, *m.source) for m in model.good()]


def first_decode_errors(model):
    for messages in model.known_partitions.values():
        errors = [m for m in messages if m.intact and not m.good]
        for error_no, m in enumerate(errors[:10], start=1):
            yield *m.position, error_no, len(errors[10:])


def resent_message_report(model):
    messages = [m for m in model.messages if m.intact and m.payload]
    for first, *duplicates in group_by(
        messages, lambda m: (m.partition, m.key, m.payload)
    ).values():
        for copy_no, m in enumerate(duplicates, start=2):
            yield *m.position, first.msg_offset, copy_no, m.appended_ms - first.appended_ms


def schema_version_usage(model):
    framed = [
        m for m in model.messages if m.intact and m.format == "avro" and m.schema_id
    ]
    for (topic, schema_id), messages in group_by(
        framed, lambda m: (m.topic, m.schema_id)
    ).items():
        status = "unregistered"
        if writer_schema := model.schemas.get((topic, schema_id)):
            writer_fields = {f["name"] for f in writer_schema["fields"]}
            readable = all(
                f["name"] in writer_fields or "default" in f
                for f in model.latest(topic)["fields"]
            )
            status = (
                "latest"
                if schema_id == model.latest_id[topic]
                else "readable" if readable else "incompatible"
            )
        yield (
            topic,
            schema_id,
            len(messages),
            max(m.appended_ms for m in messages),
            model.latest_id.get(topic),
            status,
        )


def ad_record_routing(model):
    return [
        (*m.position, *output) for m in model.good("ad_tsv") for output in ad_outputs(m)
    ]


def zoned_time_buckets(model):
    counts = Counter(
        (m.topic, width, *local_period(m.event_ms, width))
        for m in model.good()
        for width in (10, 60, 1440)
    )
    return [
        (topic, width, f"{start:%Y-%m-%d %H:%M}", ms, count)
        for (topic, width, start, ms), count in counts.items()
    ]


def output_file_manifest(model):
    def file_key(m, table, bucket, ms):
        return *m.partition, m.leader_id, table, local_period(ms, 60)[1], bucket

    for key, messages in _group_routed_messages(model.good("ad_tsv"), file_key):
        _, partition_id, leader_id, table, hour_ms, bucket = key
        record_count = len(messages)
        end_offset = messages[-1].msg_offset + 1
        file_name = f"{table}.{leader_id}.{partition_id}.{record_count}.{end_offset}.{hour_ms}.{bucket}"
        yield *key, record_count, end_offset, f"{hour_folder(table, hour_ms)}/{file_name}"


def user_bucketed_tables(model):
    for (table, bucket), messages in _group_routed_messages(
        model.good("ad_tsv"), lambda m, table, bucket, ms: (table, bucket)
    ):
        if table in ("Cookies", "Actions", "Cookie_matching"):
            users = Counter(int(m.record.split("\t")[3]) for m in messages)
            yield table, bucket, len(messages), len(users), *min(
                users.items(), key=lambda user: (-user[1], user[0])
            )


def sequence_file_sink(model):
    return [(m.topic, m.event_ms, m.record) for m in model.good("ad_tsv")]


def delimited_text_sink(model):
    return [
        (m.topic, line) for m in model.good("json") for line in m.record.split("\n")
    ]


def avro_file_sink(model):
    for (topic, day), messages in group_by(
        model.good("avro"), lambda m: (m.topic, local(m.event_ms).date())
    ).items():
        guids = {get_guid(m.record.get("header")) for m in messages} - {None}
        field_names = ",".join(field["name"] for field in model.latest(topic)["fields"])
        yield (
            topic,
            day,
            len(messages),
            len(guids),
            sum(len(m.record.get("attrs", ())) for m in messages),
            field_names,
            "deflate",
        )


def output_schema_conversion(model):
    for record in model.stored:
        target_id = (
            "10"
            if record.topic == "search_query"
            else model.latest_id.get(record.topic)
        )
        source, target = (
            model.schemas.get((record.topic, schema_id))
            for schema_id in (record.schema_id, target_id)
        )
        if not source or not target:
            continue
        source_fields = {field["name"] for field in source["fields"]}
        if all(
            field["name"] in source_fields or "default" in field
            for field in target["fields"]
        ):
            row = {
                f["name"]: (
                    vars(record).get(f["name"])
                    if f["name"] in source_fields
                    else f["default"]
                )
                for f in target["fields"]
            }
            values = (
                get_guid(row.get("header")),
                row.get("page"),
                (row.get("entity") or {}).get("kind"),
            )
            yield record.file_path, target_id, *values, *map(
                row.get, ("tags", "duration_ms", "locale")
            )


def audit_counts(model):
    return [
        (*key, len(messages), *_event_time_range(messages))
        for key, messages in _group_by_audit_key(model.good())
    ]


def routed_audit_counts(model):
    for key, messages in group_by(
        model.good("ad_tsv"),
        lambda m: (m.topic, m.event_ms // TEN_MINUTES_MS * TEN_MINUTES_MS),
    ).items():
        tables = Counter(table for m in messages for table, _, _ in ad_outputs(m))
        yield *key, tables.total(), len(messages), len(tables), tables[
            "Errors"
        ], tables["Bots"]


def audit_counts_publish(model):
    granularity = {
        (entry.run_name, entry.topic): entry.granularity for entry in model.entries
    }
    for key, counts in group_by(
        model.tallies, lambda c: (c.run_name, c.topic, c.server, c.service, c.start)
    ).items():
        yield *key, sum(c.count for c in counts), granularity[key[:2]], "store"


def audit_topic_summary(model):
    for key, entries in group_by(
        model.entries, lambda entry: (entry.run_name, entry.topic)
    ).items():
        counts = [c for entry in entries for c in entry.tallies]
        agg_funcs = {
            "errorCount": sum,
            "startTime": min,
            "endTime": max,
            "firstTimestamp": min,
            "lastTimestamp": max,
        }
        stats = [
            agg(getattr(entry, name) for entry in entries)
            for name, agg in agg_funcs.items()
        ]
        yield *key, len(entries), sum(c.count for c in counts), *stats, len(
            {(c.server, c.service) for c in counts}
        )


def audit_reconciliation(model):
    audited = Counter()
    stored = Counter(
        "/".join(record.file_path.split("/")[:6]) for record in model.hourly
    )
    for audit_row in model.tallies:
        audited[hour_folder(audit_row.topic, audit_row.start)] += audit_row.count
    compacted_prefixes = tuple(
        {
            f"{r.topic}/hourly/{r.day:%Y/%m/%d}/"
            for r in model.stored
            if r.layer == "daily"
        }
    )
    for folder in {*audited, *stored}:
        status = "short" if stored[folder] < audited[folder] else "excess"
        status = (
            "swept"
            if not stored[folder] and folder.startswith(compacted_prefixes)
            else status
        )
        yield folder, audited[folder], stored[folder], (
            "match" if audited[folder] == stored[folder] else status
        )


def run_counters(model):
    for topic, partitions in group_by(
        model.known_partitions, lambda partition: partition[0]
    ).items():
        batch = [m for partition in partitions for m in model.next_run(partition)]
        outcomes = Counter(m.intact + m.good + m.fresh for m in batch)
        yield topic, len(batch), _total_payload_bytes(batch), *(
            outcomes[checks_passed] for checks_passed in range(4)
        )


def ingest_compact_expire_cycle(model):
    """Simulate ingestion, compaction and retention, with each folder as a list of (guid, file modification time)."""
    folders = {
        key: [(record.guid, record.file_modified_at.timestamp()) for record in records]
        for key, records in group_by(
            model.stored, lambda record: (record.topic, record.layer, record.day)
        ).items()
    }
    for m in model.good("avro"):
        if m.fresh:
            key = (m.topic.replace(".", "_"), "hourly", local(m.event_ms).date())
            folders.setdefault(key, []).append(
                (get_guid(m.record.get("header")), float("inf"))
            )
    for (topic, layer, day), hourly in list(folders.items()):
        daily, age = folders.get((topic, "daily", day), []), (TODAY - day).days
        if (
            layer == "hourly"
            and 0 <= age < 15
            and all(max(mtime for _, mtime in hourly) > mtime for _, mtime in daily)
        ):
            guids = [guid for guid, _ in hourly + daily]
            folders[topic, "daily", day] = [
                (guid, 0) for guid in [*{*guids} - {None}, *[None] * guids.count(None)]
            ]
        if layer == "hourly" and 15 <= age <= 30 and daily:
            del folders[topic, layer, day]
    for (topic, layer, day), records in folders.items():
        retention_days = model.setting(topic, "retention_days", 90)
        if (
            layer == "hourly"
            or retention_days < 0
            or day > TODAY - timedelta(retention_days)
        ):
            yield topic, layer, day, len(records), len(
                {guid for guid, _ in records} - {None}
            )


def stream_ad_log_ingest(model):
    outputs = [
        (m, *output)
        for m in model.good("ad_tsv")
        if m.fresh
        for output in ad_outputs(m)
    ]
    for key, group in group_by(
        outputs, lambda output: (hour_folder(output[1], output[3]), output[1])
    ).items():
        yield *key, len(group), len(
            {output[2] for output in group}
        ), _total_payload_bytes(output[0] for output in group)


def stream_topic_landing(model):
    folders = group_by(model.good(), lambda m: m.folder)
    return [
        (folder, len(messages), len(messages), *_event_time_range(messages))
        for folder, messages in folders.items()
    ]


def stream_audit_counts(model):
    return [
        (*key, len(messages))
        for key, messages in _group_by_audit_key(m for m in model.good() if m.fresh)
    ]


def stream_count_file_merge(model):
    for key, counts in group_by(
        model.tallies, lambda c: (c.topic, c.server, c.service, c.start)
    ).items():
        run_names = [c.run_name for c in counts]
        yield *key, sum(c.count for c in counts), min(run_names), max(run_names)
