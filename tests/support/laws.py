"""Invariant checks for queries with nondeterministic output. Each takes the result rows and a ``ReferenceModel``."""

import zlib
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest

from tests.support.compare import assert_same_rows
from tests.support.model import (
    HOUR_MS,
    ad_outputs,
    group_by,
    hour_folder,
    read_until_inclusive,
    to_ms,
)


def _assert_one_valid_row_per_key(rows, choices, key_length):
    """Assert that each key has exactly one row, whose remaining columns match an entry in ``choices[key]``."""
    assert_same_rows([row[:key_length] for row in rows], choices)
    assert all(row[key_length:] in choices[row[:key_length]] for row in rows)


def message_quarantine(rows, model):
    rejected = [
        (*m.position, m.reason, len(m.payload))
        for m in model.messages
        if m.known and not m.good
    ]
    assert_same_rows([row[:-1] for row in rows], rejected)
    assert all(row[-1] for row in rows)


def log_file_bulk_load(rows, model, partitions=8):
    lines = model.table("spool_lines")
    assert Counter(row[2] for row in rows) == Counter(line.line_text for line in lines)
    unique = {
        text: group[0]
        for text, group in group_by(lines, lambda line: line.line_text).items()
        if len(group) == 1
    }
    for partition_id, messages in group_by(sorted(rows), lambda row: row[0]).items():
        assert partition_id in range(partitions)
        assert [row[1] for row in messages] == list(range(len(messages)))
        source_lines = [unique[row[2]] for row in messages if row[2] in unique]
        for file_lines in group_by(source_lines, lambda line: line.file_name).values():
            assert file_lines == sorted(file_lines, key=lambda line: line.line_no)
    assert all(checksum == zlib.crc32(text.encode()) for _, _, text, checksum in rows)


def bulk_load_existing_topic(rows, model):
    existing = [m for m in model.table("log_messages") if m.topic == "ads.beacon"]
    unchanged = [
        (m.partition_id, m.msg_offset, False, m.payload, m.checksum) for m in existing
    ]
    assert_same_rows([row for row in rows if not row[2]], unchanged)
    ends = {
        m.partition_id: m.msg_offset + 1
        for m in sorted(existing, key=lambda m: m.msg_offset)
    } or {0: 0}
    rebased = [
        (sorted(ends).index(row[0]), row[1] - ends[row[0]], row[3].decode(), row[4])
        for row in rows
        if row[2]
    ]
    log_file_bulk_load(rebased, model, len(ends))


def timed_ingest_run(rows, model):
    unread = list(model.known_partitions.values())
    for run_no, (number, events, size, tasks, *times, total) in zip(
        (1, 2), sorted(rows), strict=True
    ):
        batches = [
            read_until_inclusive(messages, lambda m: not m.intact)
            for messages in unread
        ]
        unread = [messages[len(batch) :] for messages, batch in zip(unread, batches)]
        assert (number, events, size) == (
            run_no,
            sum(map(len, batches)),
            sum(len(m.payload) for batch in batches for m in batch),
        )
        assert min(times[3:]) >= 0 and sum(times[3:]) <= total + 0.001
        assert (
            0 <= times[0] <= times[1] <= times[2] <= total
            if tasks
            else times[:3] == [None] * 3 and not events
        )


def ad_ingest_task_metrics(rows, model):
    messages = [m for m in model.messages if m.format == "ad_tsv"]
    outputs = [
        (table, len(m.payload))
        for m in messages
        if m.fresh
        for table, _, _ in ad_outputs(m)
    ]
    counters = (
        len(messages),
        sum(m.good and not m.fresh for m in messages),
        sum(not m.good for m in messages),
    )
    expected = [
        (
            table,
            len(group),
            sum(size for _, size in group),
            *(counters if table == "total" else [None] * 3),
        )
        for table, group in (
            group_by(outputs, lambda output: output[0]) | {"total": outputs}
        ).items()
    ]
    assert_same_rows([(*row[:3], *row[-3:]) for row in rows], expected)
    assert sum(-row[3] if row[0] == "total" else row[3] for row in rows) == 0
    for (
        _,
        writes,
        _,
        files,
        files_found,
        tasks,
        minimum,
        mean,
        maximum,
        wait,
        skew,
        *_,
    ) in rows:
        assert files == files_found and bool(writes) <= tasks <= files <= writes
        if tasks:
            assert (
                0 < minimum <= mean <= maximum
                and wait >= 0
                and skew == pytest.approx(mean / maximum)
            )
        else:
            assert {minimum, mean, maximum, wait, skew} == {None}


def stream_audit_window_close(rows, model):
    def is_future(m):
        return m.event_ms > m.appended_ms + HOUR_MS // 6

    valid_times = sorted(
        (m.appended_ms, m.event_ms) for m in model.good() if not is_future(m)
    )
    watermarks = list(
        accumulate((event_ms - HOUR_MS for _, event_ms in valid_times), max)
    )
    windows = group_by(
        model.good(),
        lambda m: (m.topic, *m.source, m.event_ms - m.event_ms % (HOUR_MS // 6)),
    )
    assert_same_rows([row[:4] for row in rows], windows)
    for *window, closed, total, future, pending, published, late in rows:
        messages, close_index = windows[*window], bisect_left(
            watermarks, window[-1] + HOUR_MS // 6
        )
        assert (closed, total, future) == (
            close_index < len(valid_times),
            len(messages),
            sum(map(is_future, messages)),
        )
        assert future + pending + published + late == total and not (
            pending if closed else published + late
        )
        ms_after_close = [
            m.appended_ms - valid_times[close_index][0]
            for m in messages
            if closed and not is_future(m)
        ]
        assert (
            sum(ms > 48 * HOUR_MS for ms in ms_after_close)
            <= late
            <= sum(ms >= 0 for ms in ms_after_close)
        )


def ingest_run_manifest(rows, model):
    outputs = [
        (m, hour_folder(table, ms), bucket)
        for m in model.good("ad_tsv")
        for table, bucket, ms in ad_outputs(m)
    ]
    entries = group_by(
        outputs, lambda output: (*output[1:], *output[0].partition)
    ).items()
    expected = [
        (*key, len(group), group[-1][0].msg_offset + 1, len(group))
        for key, group in entries
    ]
    assert_same_rows([(*row[:4], *row[5:]) for row in rows], expected)
    assert all(row[4] >= 1 for row in rows)


def error_file_report(rows, model):
    def error_key(error):
        return (
            error.run_name,
            error.topic,
            (error.error_text or "").split(":")[0].split("\n")[0].strip(" ")
            or "unknown",
        )

    choices = {}
    for key, errors in group_by(model.table("error_records"), error_key).items():
        counts = (
            len(errors),
            len({(e.partition_id, e.msg_offset) for e in errors}),
            len({e.partition_id for e in errors}),
        )
        choices[*key, *counts] = [(error.error_text,) for error in errors]
    _assert_one_valid_row_per_key(rows, choices, 6)


def keyless_compaction_run(rows, model):
    choices = {}
    for key, records in group_by(
        model.hourly, lambda record: (record.topic, record.day)
    ).items():
        times = [record.time for record in records if record.time is not None]
        counts = (
            len({r.file_path for r in records}),
            len(records),
            len({r.guid for r in records} - {None}),
        )
        choices[*key, *counts, min(times, default=None), max(times, default=None)] = [
            (n,) for n in range(1, 25)
        ]
    _assert_one_valid_row_per_key(rows, choices, 7)


def late_arrival_merge(rows, model):
    choices = {}
    for key, records in group_by(
        model.stored, lambda record: (record.topic, record.day)
    ).items():
        daily = [record for record in records if record.layer == "daily"]
        compacted_at = max((record.file_modified_at for record in daily), default=None)
        if late := [
            record
            for record in records
            if daily and record.file_modified_at > compacted_at
        ]:
            for guid, group in group_by(
                daily + late, lambda record: record.guid
            ).items():
                late_count = sum(record.layer == "hourly" for record in group)
                outcome = {0: "kept", len(group): "inserted"}.get(late_count, "matched")
                if guid is not None:
                    choices[*key, guid, outcome, late_count] = [
                        (record.time, record.duration_ms) for record in group
                    ]
    _assert_one_valid_row_per_key(rows, choices, 5)


def nested_key_dedup(rows, model):
    def dedup_key(r):
        header, entity = r.header or {}, r.entity or {}
        return (
            r.topic,
            r.day,
            bool(header),
            header.get("member_id"),
            r.time,
            bool(entity),
            entity.get("kind"),
        )

    groups = group_by(model.hourly, dedup_key).items()
    choices = {
        (*key, len(records)): [(r.guid, r.page, r.duration_ms) for r in records]
        for key, records in groups
    }
    _assert_one_valid_row_per_key(rows, choices, 8)


def stream_daily_upsert(rows, model):
    records = [
        (record.topic, record.day, record.guid, record.time, record.page)
        for record in model.hourly
    ]
    assert_same_rows(
        [row for row in rows if row[2] is None],
        [record for record in records if record[2] is None],
    )
    records_by_key = group_by(
        (record for record in records if record[2] is not None),
        lambda record: record[:3],
    )
    choices = {
        key: [record[3:] for record in group] for key, group in records_by_key.items()
    }
    _assert_one_valid_row_per_key(
        [row for row in rows if row[2] is not None], choices, 3
    )


def daily_key_index(rows, model):
    daily = [record for record in model.stored if record.layer == "daily"]
    by_day = group_by(daily, lambda r: (r.topic, r.day))
    by_key = group_by(daily, lambda r: (r.topic, r.guid))
    compacted_at = {
        day: max(record.file_modified_at for record in records)
        for day, records in by_day.items()
    }
    uncompacted = (
        r
        for r in model.hourly
        if not (ts := compacted_at.get((r.topic, r.day))) or r.file_modified_at > ts
    )
    pending = Counter(
        (record.topic, record.guid) for record in uncompacted if record.guid is not None
    )
    expected = [
        (*key, n, len(by_key[key]), sorted({str(r.day) for r in by_key[key]}))
        for key, n in pending.items()
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    false_positives = [row[-1] - len(row[-2]) for row in rows]
    folders = Counter(topic for topic, _ in by_day)
    assert min(false_positives, default=0) >= 0 and sum(
        false_positives
    ) <= 10 + 0.01 * sum(folders[row[0]] for row in rows)


def approx_daily_distinct_events(rows, model):
    keyed = [
        (r.topic, period, r.guid)
        for r in model.hourly
        if r.guid is not None
        for period in (str(r.day), "all")
    ]
    groups = group_by(keyed, lambda record: record[:2])
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(records)) for key, records in groups.items()],
    )
    for topic, period, record_count, estimate in rows:
        assert estimate == pytest.approx(
            len(set(groups[topic, period])), rel=0.05, abs=2
        )
        assert 1 <= estimate <= record_count


def approx_arrival_delay_quantiles(rows, model):
    timestamped_by_topic = group_by(
        (m for m in model.good() if m.origin != "append"), lambda m: m.topic
    )
    choices = {}
    for topic, messages in timestamped_by_topic.items():
        delays, size = sorted(m.appended_ms - m.event_ms for m in messages), len(
            messages
        )
        for percentile in (50, 90, 95, 99):
            within_tolerance = [
                (delay,)
                for n, delay in enumerate(delays, 1)
                if abs(n - size * percentile / 100) <= 0.002 * size + 1
            ]
            choices[topic, percentile, size] = within_tolerance
    _assert_one_valid_row_per_key(rows, choices, 3)
    assert sorted(rows) == sorted(rows, key=lambda row: (row[0], row[3], row[1]))


def approx_hot_message_keys(rows, model):
    counts = Counter((m.topic, m.key.hex()) for m in model.messages if m.key)
    totals = Counter(m.topic for m in model.messages if m.key)
    assert len({row[:2] for row in rows}) == len(rows)
    assert {key for key, count in counts.items() if count >= 0.01 * totals[key[0]]} <= {
        row[:2] for row in rows
    }
    for topic, key, total, estimate in rows:
        assert total == totals[topic] and counts[topic, key] >= 0.005 * total
        assert abs(estimate - counts[topic, key]) <= 0.005 * total


def task_time_model(rows, model):
    successful_runs = {
        run.run_name for run in model.table("ingest_runs") if run.status == "succeeded"
    }
    tasks = [
        task
        for task in model.table("task_reports")
        if None not in (task.events_read, task.bytes_read)
    ]
    for task in tasks:
        task.actual = task.finished_at and to_ms(task.finished_at) - to_ms(
            task.started_at
        )
        task.trained = task.finished_at is not None and task.run_name in successful_runs
    assert_same_rows(
        [row[:3] for row in rows],
        [(task.task_id, task.trained, task.actual) for task in tasks],
    )
    features = {
        task.task_id: [1, task.events_read / 1e3, task.bytes_read / 1e6]
        for task in tasks
    }
    if training := [task for task in tasks if task.trained]:
        weights = np.linalg.lstsq(
            [features[task.task_id] for task in training],
            [task.actual for task in training],
        )[0]
        assert [row[3] for row in rows] == pytest.approx(
            [weights @ features[row[0]] for row in rows], rel=1e-8
        )
    else:
        assert all(row[3] is None for row in rows)


def volume_drop_alerts(rows, model):
    volumes = Counter()
    for audit_row in model.tallies:
        volumes[audit_row.topic, audit_row.start // HOUR_MS] += audit_row.count
    hours = [hour for _, hour in volumes] or [0]
    eval_hours = range(max(hours) - 71, max(hours) + 1)
    topics = {topic for topic, _ in volumes}
    assert_same_rows(
        [row[:3] for row in rows],
        [(t, hour * HOUR_MS, volumes[t, hour]) for t in topics for hour in eval_hours],
    )
    assert all(
        0 <= expected < np.inf and alert == (actual < expected / 2)
        for *_, actual, expected, alert in rows
    )
    if (total := sum(row[2] for row in rows)) >= 2000:
        means = {
            t: np.mean([volumes[t, hour] for hour in range(min(hours), eval_hours[0])])
            for t in topics
        }
        squared_error = sum(
            (actual - expected) ** 2 for _, _, actual, expected, _ in rows
        )
        assert squared_error <= (0.9 if total >= 20000 else 1.25) * sum(
            (row[2] - means[row[0]]) ** 2 for row in rows
        )
