"""Small tables full of edge cases. Every name, payload, error text and corruption is made up for the tests."""

import json
import zlib
from datetime import datetime, timedelta
from itertools import count, cycle

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logwharf.frames import create_local_df
from logwharf.sources.tables import TABLE_COLUMNS
from tests.support import plain_avro
from tests.support.model import CUTOFF_MS, EPOCH, HOUR_MS, NOW_MS, TODAY, YEAR_3000

COLUMNS = TABLE_COLUMNS | {
    "events": "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, props string",
    "lineitem": "l_orderkey bigint, l_linenumber int, l_quantity double, l_shipdate timestamp_ntz",
}

# First occurrence of 01:30 local time on the night DST ends. The second occurrence is an hour later.
DST_REPEATED_HOUR_MS = 1730622600000
RECENT_MS = NOW_MS - 5 * HOUR_MS
RUNS = ["2024-11-01-22-00-00", "2024-11-02-00-00-00", "2024-11-02-02-00-00"]


def record_schema(name, *fields):
    field_defs = [dict(zip(("name", "type", "default"), field)) for field in fields]
    return {
        "type": "record",
        "name": name,
        "namespace": "made.up",
        "fields": field_defs,
    }


def header_field(member_id_type):
    nullable_string = ["null", "string"]
    guid = {"type": "fixed", "name": "Guid", "size": 16}
    fields = (
        ("member_id", member_id_type),
        ("time", "long"),
        ("server", nullable_string),
        ("service", nullable_string),
        ("guid", guid),
    )
    return "header", ["null", record_schema("Header", *fields)], None


ATTRS = "attrs", {"type": "map", "values": "string"}, {}
KIND = {"type": "enum", "name": "Kind", "symbols": ["PERSON", "POST"]}
ENTITY = (
    "entity",
    ["null", record_schema("Entity", ("kind", KIND), ("id", "string"))],
    None,
)
TAGS = "tags", {"type": "array", "items": "string"}, []
ACTIVITY_0 = record_schema("Activity", header_field("int"), ("duration_ms", "int"))
ACTIVITY_1 = record_schema(
    "Activity",
    header_field("int"),
    ("page", "string"),
    ("duration_ms", "int"),
    ("is_beta", "boolean", False),
    ATTRS,
)
ACTIVITY_2 = record_schema(
    "Activity",
    header_field("long"),
    ("page", "string"),
    ("duration_ms", "long"),
    ATTRS,
    ENTITY,
    TAGS,
)
ACTIVITY_3 = record_schema(
    "Activity",
    header_field("long"),
    ("page", "string"),
    ENTITY,
    TAGS,
    ATTRS,
    ("duration_ms", "long"),
    (
        "locale",
        "string",
        "und",
    ),
)
GAUGE_FIELDS = ("id", "long"), ("timestamp", ["null", "long"], None), ("name", "string")
GAUGE_1 = record_schema("Gauge", *GAUGE_FIELDS, ("reading", "float"))
GAUGE_2 = record_schema("Gauge", *GAUGE_FIELDS, ("reading", "double"), ATTRS)
NOTICE = record_schema(
    "Notice",
    ("id", "long"),
    ("name", "string"),
    ("note", ["null", "string"], None),
    ATTRS,
)

SCHEMAS = {
    ("page_view", "1"): ACTIVITY_0,
    ("page_view", "2"): ACTIVITY_1,
    ("page_view", "-7"): ACTIVITY_3,
    ("page_view", "9"): ACTIVITY_2,
    ("page_view", "17"): ACTIVITY_3,
    ("search_query", "10"): ACTIVITY_2,
    ("search_query", "18"): ACTIVITY_3,
    ("search_query", "3"): ACTIVITY_2,
    ("feed_update", "2"): ACTIVITY_1,
    ("feed_update", "17"): ACTIVITY_3,
    ("profile_edit", "2"): ACTIVITY_1,
    ("page_view_test", "2"): ACTIVITY_1,
    ("host.metrics", "6"): GAUGE_1,
    ("host.metrics", "12"): GAUGE_2,
    ("notice_log", "13"): NOTICE,
}

STATE = {"type": "enum", "name": "State", "symbols": ["LOST", "CREATED"]}
PARCEL = record_schema(
    "Parcel",
    ("id", "long"),
    ("customer", "bytes"),
    ("status", STATE),
    ("measure", ["long", "string", "boolean"]),
    ("destination", ["null", "string", record_schema("Street", ("town", "string"))]),
    (
        "stops",
        {
            "type": "array",
            "items": record_schema("Stop", ("site", "string"), ("status", "State")),
        },
    ),
    ("extras", {"type": "map", "values": ["long", "string", "null", "boolean"]}),
)


def shipment_schema(measure_types, **status_overrides):
    status = (
        STATE
        | {"name": "Status", "aliases": ["State"], "symbols": ["CREATED", "UNKNOWN"]}
        | status_overrides
    )
    address = record_schema("Address", ("city", "string"), ("zip", "string", "")) | {
        "aliases": ["Street"]
    }
    schema = record_schema(
        "Shipment",
        ("shipment_id", "long"),
        ("recipient", "string"),
        ("status", status),
        ("measure", ["null", *measure_types]),
        (
            "destination",
            ["null", record_schema("Locker", ("city", "string")), address, "string"],
        ),
        (
            "stops",
            {
                "type": "array",
                "items": record_schema(
                    "Stop", ("site", "string"), ("status", "Status")
                ),
            },
        ),
        ("extras", {"type": "map", "values": ["null", "boolean", "long", "string"]}),
    )
    for field, alias in zip(
        [*schema["fields"][:2], address["fields"][0]], ("id", "customer", "town")
    ):
        field["aliases"] = [alias]
    return schema | {"aliases": ["Parcel"]}


SHIPMENT_SCHEMAS = {
    ("scans", "9"): PARCEL,
    ("scans", "10"): shipment_schema(["double", "long", "string"], default="UNKNOWN"),
    ("returns", "9"): PARCEL,
    ("returns", "11"): shipment_schema(["string", "double"]),
}
SETTINGS = {
    "ads.delivery": {
        "payload_format": "ad_tsv",
        "max_rows": 2**63 - 1,
        "partition_minutes": 30,
    },
    "ads_sync": {
        "payload_format": "ad_tsv",
        "max_rows": 3,
        "ignore_source": True,
        "time_zone": "Nowhere/Land",
    },
    "web.access": {
        "payload_format": "json",
        "time_format": "iso",
        "max_rows": -1,
        "time_zone": "America/New_York",
    },
    "edge.health": {
        "payload_format": "json",
        "time_field": "probe.time",
        "time_format": "unix",
        "partition_minutes": 0,
    },
    "app_telemetry": {
        "payload_format": "json",
        "time_format": "unix_milliseconds",
        "time_zone": "Asia/Kolkata",
    },
    "debug_trace": {
        "payload_format": "json",
        "move_to_latest": True,
        "retention_days": 0,
    },
    "it's 100% ${odd}": {
        "payload_format": "json",
        "time_field": "a`b",
        "time_format": "unix_seconds",
        "max_rows": 0,
    },
    "page_view": {
        "payload_format": "avro",
        "retention_days": 30,
        "file_count": -2,
        "partition_minutes": 1440,
    },
    "search_query": {
        "payload_format": "avro",
        "retention_days": -1,
        "file_count": 40,
        "ignore_source": True,
    },
    "host.metrics": {"payload_format": "avro", "partition_minutes": 120},
    "notice_log": {"payload_format": "avro_json"},
    "orphan_events": {"payload_format": "avro"},
    "scratch_tmp": {"payload_format": "JSON"},
}


def at(ms, extra_us=0):
    return EPOCH + timedelta(milliseconds=ms, microseconds=extra_us)


def message(
    topic, partition_id, offset, payload, key=None, corrupt=False, appended_ms=RECENT_MS
):
    payload = payload.encode() if isinstance(payload, str) else payload
    checksum = (
        zlib.crc32((key if key and offset % 2 else b"") + (payload or b"")) ^ corrupt
    )
    return (
        topic,
        partition_id,
        offset,
        offset // 5 % 2,
        key,
        payload,
        checksum,
        at(appended_ms + offset % 7, 999),
    )


def make_ad_line(
    event="AdView",
    user="130",
    time=RECENT_MS,
    number="9",
    request="r",
    instance="i",
    cookies="",
    more="",
):
    fields = (
        event,
        number,
        request,
        user,
        "192.0.2.1",
        time,
        7,
        instance,
        "https://é.example",
        "UA",
        cookies,
        more,
    )
    return "\t".join(map(str, fields))


def make_activity(guid=1, time=RECENT_MS, member=5, server="node", **overrides):
    header = {
        "member_id": member,
        "time": time,
        "server": server,
        "service": "front ",
        "guid": bytes([guid]) * 16,
    }
    return {
        "header": header,
        "page": "/a",
        "duration_ms": 12,
        "attrs": {"b": "1", "é": "2", "B": ""},
    } | overrides


def encode_framed_record(topic, schema_id, record):
    return (
        b"\0"
        + int(schema_id).to_bytes(4, signed=True)
        + plain_avro.encode(record, SCHEMAS[topic, schema_id])
    )


def _ad_payloads():
    events = [
        "AdClick",
        "AdView",
        "Video",
        "AdSelect",
        "BeaconView",
        "ConversionAction",
        "InteractionTracker",
    ]
    events += ["CookieMatching", "AdClick ", "adview", ""]
    users = [
        "-2",
        " -2\x01",
        "-130",
        "+130",
        " 44",
        "12.0",
        "",
        "anon",
        str(-(2**63)),
        str(2**64),
        "١٢",
        "7\n",
    ]
    timestamps = [
        0,
        -13,
        "",
        "12L",
        10**21,
        YEAR_3000,
        YEAR_3000 - 1,
        7,
        f"+{RECENT_MS}",
        CUTOFF_MS - 1,
        CUTOFF_MS,
    ]
    return [
        *(
            make_ad_line(event, cookies=cookies)
            for event in events
            for cookies in ("", " ")
        ),
        *(
            make_ad_line(event, user, cookies="c")
            for event in ("AdClick", "BeaconClick")
            for user in users
        ),
        *(
            make_ad_line("ExternalUserSegment", time=ts)
            for ts in [
                *timestamps,
                DST_REPEATED_HOUR_MS,
                DST_REPEATED_HOUR_MS + HOUR_MS,
            ]
        ),
        *(
            make_ad_line(number=format_version)
            for format_version in ("", "v9", str(2**31), str(-(2**31)))
        ),
        make_ad_line("AdSelect", request=""),
        make_ad_line("Video", instance="", more="changed\textra\t"),
        make_ad_line("CookieMatching", "anon"),
        make_ad_line().encode().replace(b"UA", b"\xed\xa0\x80"),
        "a\tb\tc\t-130\te\t-17",
        "a\tb\tc",
        b"",
        None,
    ]


def _json_payloads(time_field, timestamps):
    valid_ts = timestamps[0]
    invalid_timestamps = [
        "null",
        "true",
        "0",
        "-5",
        '""',
        '"soon"',
        "1e30",
        "[1]",
        '{"a":1}',
        '"12.5"',
        '" 12"',
        "123456789012345678901234",
    ]
    return [
        *(f'{{"{time_field}":{ts}}}' for ts in [*timestamps, *invalid_timestamps]),
        f'{{"{time_field}":1,"x":{{"k":1,"k":2}},"{time_field}":{valid_ts}}}',
        f' \r\n{{ "z" : "é\\n" ,\n\n "{time_field}" : {valid_ts} }}\n',
        f'{{"inner":{{"{time_field}":{valid_ts}}},"{time_field.upper()}":{valid_ts},"probe":{{"time":{valid_ts}}}}}',
        *(
            f'{{"{time_field}":{valid_ts}}}{suffix}'
            for suffix in (" x", "{}", ",{}", "]", '],"x":[', "\0")
        ),
        *(
            "{}",
            "[{}]",
            "17",
            "null",
            '"text"',
            " ",
            '{"a":1',
            "{'a':1}",
            '{"a":NaN}',
            '{"a":01}',
            '{"a":1,}',
        ),
        *('{"a":"\t"}', '{"a":"\\q"}', "\ufeff{}", b'{"a":"\xff"}', None),
    ]


def _activity_payloads():
    full_record = make_activity(
        2,
        DST_REPEATED_HOUR_MS,
        2**40,
        None,
        entity={"kind": "POST", "id": "9"},
        tags=["b", "", "a"],
        locale="de",
    )
    encoded = encode_framed_record("page_view", "17", full_record)
    # A two-block map with the same key in both blocks. The first block has a negative count followed by a byte size.
    map_blocks = b"\x01\x08\x02k\x021" + b"\x02\x02k\x022" + b"\0"
    return [
        *(
            encode_framed_record(
                "page_view", schema_id, make_activity(time=RECENT_MS - 30 * HOUR_MS)
            )
            for schema_id in ("1", "2", "9", "17", "-7")
        ),
        *(
            encode_framed_record("page_view", "17", make_activity(3, ts))
            for ts in (0, CUTOFF_MS - 1, YEAR_3000, NOW_MS + 99 * HOUR_MS)
        ),
        encode_framed_record("page_view", "2", make_activity(header=None, attrs={}))[
            :-1
        ]
        + map_blocks,
        encode_framed_record("search_query", "18", make_activity()),
        encode_framed_record("page_view", "17", make_activity(page="ab")).replace(
            b"\x04ab", b"\x04\xff\xfe"
        ),
        *(
            encoded,
            encoded,
            encoded + b"trailing",
            encoded[:-1],
            encoded[:9],
            encoded[:5],
            encoded[:4],
            b"\1" + encoded[1:],
        ),
        encoded[:5] + b"\x06" + encoded[6:],
        encoded[:5] + b"\xff" * 40,
    ]


def _notice_payloads():
    valid_record = {
        "id": 1,
        "name": 'é"\\',
        "note": {"string": ""},
        "attrs": {"b": "1", "a": ""},
    }
    overrides = [
        {},
        {"note": None, "attrs": {}, "other": [1]},
        {"note": "bare"},
        {"note": {"int": 1}},
        {"note": {"string": 1}},
    ]
    overrides += [
        {"note": {"string": "a", "x": 1}},
        {"note": {}},
        {"id": "1"},
        {"id": 1.5},
        {"id": 2**63},
        {"id": True},
    ]
    overrides += [
        {"name": 5},
        {"name": None},
        {"attrs": {"a": 1}},
        {"attrs": {"a": None}},
        {"attrs": []},
        {"attrs": None},
    ]
    return [
        *(json.dumps(valid_record | override) for override in overrides),
        *(
            json.dumps(
                {name: valid_record[name] for name in valid_record if name != missing}
            )
            for missing in valid_record
        ),
        '{"id":1,"name":"n","note":null,"attrs":{"k":"1","j":"3","k":"2"}}',
        json.dumps(valid_record)[:-1],
        json.dumps([valid_record]),
    ]


def _shipment_log():
    stops = [{"site": site, "status": "CREATED"} for site in ("b", "", "a")]
    extras = {"é": None, "b": True, "a": 2**62, "B": "1"}
    parcel = {
        "id": 2**62,
        "customer": "Zoë".encode(),
        "status": "CREATED",
        "measure": 7,
        "stops": [],
        "extras": {},
    }
    overrides = [{}, {"status": "LOST"}, {"customer": b"\xff"}, {"measure": True}]
    overrides.append({"measure": "12", "destination": "dock"})
    overrides.append(
        {
            "measure": 2**60 + 1,
            "destination": {"town": "Ulm"},
            "stops": stops,
            "extras": extras,
        }
    )
    payloads = [
        b"\0\0\0\0\x09"
        + plain_avro.encode(parcel | override, plain_avro.inline_named_types(PARCEL))
        for override in overrides
    ]
    payloads += [
        payloads[-1][:-1],
        b"\0\0\0\0\x08" + payloads[0][5:],
        None,
        payloads[0],
    ]
    return [
        message(topic, 0, offset, payload, corrupt=offset == len(payloads) - 1)
        for topic in ("scans", "returns", "unregistered")
        for offset, payload in enumerate(payloads)
    ]


def _log():
    seconds = RECENT_MS // 1000
    timestamp_strings = [
        "[03/Nov/2024:01:30:00 -0700]",
        "[03/Nov/2024:01:30:00 -0800]",
        "[31/Feb/2024:01:30:00 +0000]",
        "2024-11-03",
        *(
            f"2024-11-03T01:30:00{utc_offset}"
            for utc_offset in ("Z", "-08:00", "z", "-0800", "Z ", "")
        ),
        *(
            f"{ts}Z"
            for ts in (
                "2024-02-30T01:30:00",
                "2024-11-03t01:30:00",
                "2024-11-03T24:00:00",
            )
        ),
    ]
    gauge = {"id": 1, "name": "load", "reading": 40.4}
    partitions = {
        ("ads.delivery", 0, 65500): _ad_payloads(),
        ("ads.delivery", 1, 0): [
            make_ad_line("BeaconView", user, cookies="c") for user in range(60)
        ],
        ("ads_sync", 0, 2**33): [
            make_ad_line(time=RECENT_MS + hours * HOUR_MS)
            for hours in (0, 1, 2, 0, 3, 3, -90, 5)
        ],
        ("web.access", 0, 0): _json_payloads(
            "timestamp", [json.dumps(ts) for ts in timestamp_strings]
        ),
        ("edge.health", 0, 10): _json_payloads(
            "probe.time",
            [seconds, f"{seconds}.75", f'"+{seconds}"', "1.7307e9", RECENT_MS],
        ),
        ("app_telemetry", 3, 131000): _json_payloads(
            "timestamp", [RECENT_MS, seconds, f'"{RECENT_MS}"']
        ),
        ("ads.beacon", 3, 2**33): [None, "old"],
        ("ads.beacon", 8, 0): ["old"],
        ("debug_trace", 0, 5): ["{}", "{}"],
        ("it's 100% ${odd}", 0, 0): [f'{{"a`b":{seconds - 7200}}}'],
        ("page_view", 0, 100): _activity_payloads(),
        ("search_query", 0, 7): [
            encode_framed_record("search_query", schema_id, make_activity(0))
            for schema_id in ("18", "10", "3")
        ],
        ("host.metrics", 0, 0): [
            encode_framed_record("host.metrics", "6", gauge),
            encode_framed_record(
                "host.metrics", "12", gauge | {"timestamp": CUTOFF_MS}
            ),
        ],
        ("notice_log", 0, 0): _notice_payloads(),
        ("orphan_events", 0, 0): [b"\0\0\0\0\x4d"],
        ("scratch_tmp", 0, 0): ["{}"],
        ("profile_edit", 0, 0): ["{}"],
    }
    rows = []
    for (topic, partition_id, offset), payloads in partitions.items():
        for payload, step, key in zip(
            payloads, cycle([1, 1, 1, 4]), cycle([None, b"0", b"", b"0", b"\xff"])
        ):
            rows.append(message(topic, partition_id, offset, payload, key))
            offset += step
    for partition_id, (topic, payload) in enumerate(
        [("ads.delivery", make_ad_line()), ("app_telemetry", "{}")] * 2, start=5
    ):
        for index, offset in enumerate([3, 4, 9, 1003, 1004, 70000, 70001, 400000]):
            corrupt = index in ((2, 3, 6) if partition_id < 7 else (0, 7))
            rows.append(
                message(
                    topic,
                    partition_id,
                    offset,
                    payload,
                    None,
                    corrupt,
                    CUTOFF_MS + (index - 1) * HOUR_MS,
                )
            )
    return rows[::-1]


def _day_path(days_ago):
    return f"{TODAY - timedelta(days_ago):%Y/%m/%d}"


def _landed_records():
    part_numbers, rows = count(), []

    def add_records(folder, mtime_offset_us, schema_id, *records, name=None):
        path = f"{folder}/{name or f'part-{next(part_numbers)}.avro'}"
        for record in records:
            fields = (
                "header",
                "page",
                "entity",
                "tags",
                "attrs",
                "duration_ms",
                "locale",
            )
            rows.append(
                (
                    path,
                    at(RECENT_MS, mtime_offset_us),
                    schema_id,
                    *map(record.get, fields),
                )
            )

    no_header = make_activity(header=None)
    null_fields = make_activity(
        header=dict.fromkeys(make_activity()["header"]),
        entity={"kind": None, "id": None},
    )
    full_record = make_activity(
        2,
        member=2**40,
        page=' "é"\n',
        entity={"kind": "POST", "id": "1"},
        tags=["", "b"],
        locale="",
    )
    for days_ago, hourly_offset_us in {
        0: 1,
        1: 0,
        14: 5000,
        15: 5000,
        30: -1,
        31: 1,
    }.items():
        add_records(
            f"page_view/daily/{_day_path(days_ago)}",
            0,
            "17",
            make_activity(1),
            full_record,
            full_record,
            no_header,
        )
        add_records(
            f"page_view/hourly/{_day_path(days_ago)}/07",
            hourly_offset_us,
            "2",
            make_activity(1, page="/b"),
            make_activity(4),
            no_header,
        )
        add_records(
            f"page_view/hourly/{_day_path(days_ago)}/08",
            -9000,
            "9",
            make_activity(5),
            make_activity(5),
            make_activity(0),
            null_fields,
        )
    for days_ago in (-1, 2, 20):
        add_records(
            f"search_query/hourly/{_day_path(days_ago)}/00",
            7,
            "18",
            full_record,
            make_activity(0),
            make_activity(0, time=1),
            no_header,
            no_header,
        )
        add_records(
            f"search_query/hourly/{_day_path(days_ago)}/00",
            7,
            "10",
            make_activity(6, attrs=None),
            name="same.avro",
        )
        add_records(
            f"search_query/hourly/{_day_path(days_ago)}/00",
            7,
            "3",
            make_activity(7, tags=[]),
            name="same.avro",
        )
    schema_violations = [
        {"page": None},
        {"duration_ms": 2**31},
        {"attrs": {"k": None}},
        {"header": make_activity()["header"] | {"guid": b"x"}},
    ]
    add_records(
        f"page_view/hourly/{_day_path(3)}/01",
        0,
        "2",
        full_record,
        *(make_activity(8) | violation for violation in schema_violations),
    )
    add_records(
        f"page_view/hourly/{_day_path(3)}/01",
        0,
        "9",
        make_activity(tags=[None]),
        make_activity(entity={"kind": "ODD", "id": ""}),
    )
    add_records(
        f"page_view/hourly/{_day_path(4)}/01",
        0,
        "1",
        make_activity(page=None, attrs=None),
    )
    add_records(f"page_view/hourly/{_day_path(4)}", 9, "404", make_activity(9))
    for declared_count in (1, 2, 3):
        name = f"page_view.4.0.{declared_count}.900.{RECENT_MS}.0.avro"
        add_records(
            f"page_view/hourly/{_day_path(6)}/01",
            0,
            "17",
            make_activity(declared_count),
            full_record,
            name=name,
        )
    for topic in ("feed_update", "profile_edit", "page_view_test"):
        add_records(
            f"{topic}/hourly/{_day_path(7)}/01",
            0,
            "2",
            make_activity(),
            make_activity(),
            no_header,
            no_header,
        )
        add_records(
            f"{topic}/hourly/{_day_path(8)}/01",
            0,
            "2",
            make_activity(),
            null_fields,
            null_fields,
            name="a.avro",
        )
        add_records(
            f"{topic}/hourly/{_day_path(8)}/01",
            0,
            "17",
            full_record,
            make_activity(2),
            make_activity(entity={"kind": None}),
            name="b.avro",
        )
    for days_ago in (5, 89, 90):
        add_records(
            f"Un listed+%41/{'hourly' if days_ago == 5 else 'daily'}/{_day_path(days_ago)}",
            0,
            "1",
            make_activity(),
        )
    for name in (
        ".part.avro",
        "_SUCCESS",
        "part.avro.tmp",
        "_temporary/part.avro",
        "../part.avro",
    ):
        add_records(
            f"page_view/hourly/{_day_path(1)}/07",
            10**9,
            "17",
            make_activity(99),
            name=name,
        )
    for invalid_folder in (
        "page_view/hourly/2024/09/31/00",
        f"restore/page_view/daily/{_day_path(1)}",
        "page_view/weekly/2024/11/01",
        "",
    ):
        add_records(invalid_folder, 0, "17", make_activity(99))
    return rows


def _store_files():
    files = {
        row[0]: (100, row[1]) for row in _landed_records() if not row[0].startswith("/")
    }
    for topic in ("geo", "Geo", "geo_test", "debug_trace", ".trash", "_staging"):
        for days_ago in (0, 15, 90, 400):
            files[f"{topic}/hourly/{_day_path(days_ago)}/00/a.avro"] = (
                2**31 * (days_ago + 1),
                at(RECENT_MS, 2000),
            )
            files[f"{topic}/hourly/{_day_path(days_ago + 1)}/00/a.deflate"] = (
                1610612736,
                at(RECENT_MS),
            )
            if topic != "Geo":
                files[
                    f"{topic}/daily/{_day_path(days_ago)}/{'_SUCCESS' if days_ago == 15 else 'b.avro'}"
                ] = (471859200, at(RECENT_MS))
    for invalid_path in (
        "README",
        "geo/notes",
        "geo/daily/2023/10/02x",
        "geo_test/daily/2023/02/30/a.avro",
        "Geo/daily/2023/01/01",
    ):
        files[invalid_path] = (0, at(0))
    return [(path, *metadata) for path, metadata in files.items()]


def _count_files():
    def make_entry(topic="page_view", start=RECENT_MS, events=3, **overrides):
        source_count = {
            "server": "node",
            "service": "front",
            "start": start,
            "count": events,
        }
        counts = {
            "a": source_count,
            "b": source_count | {"service": "Front ", "count": 0, "extra": [1]},
        }
        return {
            "topic": topic,
            "granularity": 600000,
            "startTime": 5,
            "endTime": 9,
            "errorCount": 1,
            "counts": counts,
        } | overrides

    valid_docs = [
        [make_entry()],
        [make_entry(start=RECENT_MS + HOUR_MS), make_entry("host.metrics", writer={})],
        [make_entry(granularity=1, counts={})],
        [],
    ]
    valid_docs += [
        [
            make_entry(start=RECENT_MS - hours * HOUR_MS, events=hours)
            for hours in (2, 24, 100, 200)
        ]
    ]
    valid_docs += [
        [
            {
                "topic": "",
                "counts": {"x": {"server": "", "service": "", "start": RECENT_MS}},
            }
        ]
    ]
    malformed_docs = [
        make_entry(),
        [make_entry(), None],
        [make_entry(topic=5)],
        [make_entry(topic=None)],
        [make_entry(counts=[])],
        [make_entry(endTime="9")],
    ]
    malformed_docs += [
        [make_entry(events=1.5)],
        [make_entry(counts={"a": {"server": "node"}})],
        [make_entry(counts={"a": None})],
    ]
    contents = [
        json.dumps(document, indent=index % 2 or None)
        for index, document in enumerate(valid_docs + malformed_docs)
    ]
    contents += [
        contents[1],
        contents[1].replace('"b"', '"a"'),
        contents[0][:-2],
        contents[0] + "]",
        "",
        None,
    ]
    return [
        (f"counts.{index:02}", RUNS[index // 3 % 2], content)
        for index, content in enumerate(contents)
    ]


def _error_records():
    error_messages = cycle(
        [
            "made.up.Timeout: slow\n\tat here",
            "  made.up.Timeout ",
            None,
            "",
            ": x",
            "Odd\nCaused by: y",
            "\tOdd",
        ]
    )
    positions = [row[:3] for row in _log()[::9]] + [
        ("page_view", 0, 1),
        ("scratch_tmp", 0, 0),
        ("gone", 0, 0),
    ]
    rows = [
        (run, *position, error)
        for position, run, error in zip(positions * 2, cycle(RUNS), error_messages)
    ]
    return rows + rows[:3]


def _task_reports():
    rows = []
    for task_id in range(24):
        run = [*RUNS, "unlisted"][task_id % 4]
        event_count = task_id * task_id % 17 * 100
        size_bytes = task_id * 7 % 11 * 10**6
        finished_at = (
            None
            if task_id == 5
            else at(
                RECENT_MS
                + (0 if run == "unlisted" else 900 + event_count + size_bytes // 10**4),
                task_id % 3 * 400,
            )
        )
        started_at = finished_at if run == "unlisted" else at(RECENT_MS - task_id, 500)
        rows.append(
            (
                task_id,
                run,
                started_at,
                finished_at,
                None if task_id == 6 else event_count,
                size_bytes,
                task_id,
                None,
                3,
            )
        )
    return rows


def build_table_rows():
    committed_offsets = [
        ("ads.delivery", 0, 65502),
        ("ads.delivery", 0, 65504),
        ("ads.delivery", 5, 1004),
        ("ads_sync", 0, 2**33 + 1),
    ]
    committed_offsets += [
        ("edge.health", 0, 2),
        ("page_view", 0, 10**6),
        ("search_query", 0, 10),
        ("gone", 1, 8),
        ("scratch_tmp", 0, 1),
    ]
    event_types = ["click", "view", "purchase", "signup", "Click", "", None, "_a/b.c%"]
    user_ids = [0, -130, 7, None, -(2**63)]
    timestamps = [
        datetime(2024, 1, 1, 23, 59, 59, 999999),
        datetime(2024, 3, 10, 2, 30),
        None,
    ]
    lines = [make_ad_line(), "", "é", make_ad_line()]
    return {
        "log_messages": _log(),
        "topic_settings": [
            {"topic": topic} | settings for topic, settings in SETTINGS.items()
        ],
        "schema_versions": [
            (seq, *key, json.dumps(schema))
            for seq, (key, schema) in enumerate(SCHEMAS.items())
        ][::-1],
        "ingest_runs": [
            ("2024-10-30-00-00-00", "killed", None, 40, 1),
            ("2024-10-31-00-00-00", "succeeded", None, 48000, 1),
            (RUNS[0], "succeeded", None, 300, 1),
            (RUNS[1], "succeeded", at(RECENT_MS - 10), 1900, 50),
            (RUNS[2], "Succeeded", at(RECENT_MS - 9000), 20, 2),
        ],
        "committed_offsets": [
            *(
                (RUNS[1], f"offsets-{n}", topic, partition, n, offset)
                for n, (topic, partition, offset) in enumerate(committed_offsets)
            ),
            *(
                (run, "offsets-0", "ads.delivery", 1, 0, 30)
                for run in (RUNS[0], RUNS[2])
            ),
        ],
        "evolving_messages": _shipment_log(),
        "evolving_schemas": [
            (n, *key, json.dumps(schema))
            for n, (key, schema) in enumerate(SHIPMENT_SCHEMAS.items())
        ],
        "error_records": _error_records(),
        "task_reports": _task_reports(),
        "count_files": _count_files(),
        "store_files": _store_files(),
        "landed_records": _landed_records(),
        "spool_lines": [
            (name, first_line + n, lines[n % 4] + name * n)
            for name, first_line in {"b": 1, "a": 65520}.items()
            for n in range(40)
        ],
        "events": [
            (n % 50, timestamps[n % 3], user_ids[n % 5], event_types[n % 8], 1.5, "{}")
            for n in range(130)
        ],
        "lineitem": [
            (
                n % 4,
                [1, 2, None][n % 7 % 3],
                float(n),
                [*timestamps, datetime(998, 1, 1)][n % 5 % 4],
            )
            for n in range(90)
        ],
    }


def write_tables(folder, tables):
    """Write each table to Parquet and return the folder path. Rows are dicts or tuples in column order."""
    for name, rows in tables.items():
        write_rows(f"{folder}/{name}.parquet", rows, COLUMNS[name])
    return str(folder)


def write_rows(path, rows, schema_ddl):
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(row_dicts, schema), path)


def make_log(spark, **payloads_by_topic):
    """Build a log DataFrame with one partition per topic and consecutive offsets starting at 0."""
    rows = [
        message(topic, 0, *entry)
        for topic, payloads in payloads_by_topic.items()
        for entry in enumerate(payloads)
    ]
    return create_local_df(spark, rows, COLUMNS["log_messages"])
