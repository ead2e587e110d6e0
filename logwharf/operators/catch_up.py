"""Split a backlog into consecutive runs, each resuming where the previous one stopped.

A run's end depends on its start, so runs are inherently sequential. They can still be computed in parallel
over offset blocks, because the only state that crosses a block boundary is the limit of the open run.

1. Summarize each block as a small step function of the incoming limit.
2. Scan each partition's step functions in order, instead of its messages, to find each block's incoming limit.
3. Split each block into run segments starting from that limit, then aggregate the segments per run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from logwharf.frames import aggregate
from logwharf.functions.messages import (
    IS_CHECKSUM_VALID,
    PARTITION_KEY,
    PAYLOAD_BYTES,
    MESSAGE_ID_COLUMNS,
)
from logwharf.functions.sql import literal
from logwharf.operators.ordered import BLOCK_BITS, block_id_sql
from logwharf.operators.run_blocks import ALWAYS, NONE, Block, StepFunction
from logwharf.sources.catalog import Catalog

DEFAULT_ROW_CAP = 1000

_BLOCK_KEY = (*PARTITION_KEY, "block")
_BLOCK_KEY_SCHEMA = "topic string, partition_id bigint, block bigint"


def split_runs_by_event_time(
    event_times: DataFrame, window_ms: int, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Split into runs, ending each after the first fresh message more than ``window_ms`` past its first fresh one."""
    window_end = f"fresh_ms + {window_ms}L"
    runs = _split_into_runs(
        event_times,
        block_bits,
        limit=window_end,
        stops_after="fresh_ms",
        weight="fresh_ms IS NOT NULL",
    )
    return runs.selectExpr(
        *PARTITION_KEY,
        "run_no",
        f"run_limit - {window_ms}L AS window_start_ms",
        "first_offset",
        "next_offset",
        "messages_read",
        "weight AS landed",
    )


def split_runs_by_row_cap(
    log: DataFrame, catalog: Catalog, block_bits: int = BLOCK_BITS
) -> DataFrame:
    """Split into runs that span at most the topic's ``max_rows`` offsets and end early after a corrupt message."""
    max_offset_delta = catalog.per_topic(
        lambda topic: literal((topic.max_rows or DEFAULT_ROW_CAP) - 1)
    )
    runs = _split_into_runs(
        log,
        block_bits,
        limit=f"least(try_add(msg_offset, {max_offset_delta}), {ALWAYS - 1}L)",
        stops_before="msg_offset",
        stops_after=f"IF({IS_CHECKSUM_VALID}, NULL, {ALWAYS}L)",
        weight=PAYLOAD_BYTES,
        limits_rise=True,
    )
    return runs.selectExpr(
        *PARTITION_KEY,
        "run_no",
        "first_offset",
        "next_offset",
        "messages_read",
        "weight AS payload_bytes",
        "forced AS hit_corrupt",
    )


def _split_into_runs(
    messages: DataFrame,
    block_bits: int,
    limit: str,
    stops_after: str,
    weight: str,
    stops_before: str = "NULL",
    limits_rise: bool = False,
) -> DataFrame:
    """Split each topic partition into runs.

    A run's limit is the first non-null ``limit`` among its messages. The run ends before a message whose
    ``stops_before`` exceeds the limit, or after one whose ``stops_after`` does. Set ``limits_rise`` only if limits
    increase monotonically with the offset; this prunes most of a block's possible incoming limits.
    """
    columns = {
        "run_limit": limit,
        "stops_before": stops_before,
        "stops_after": stops_after,
        "weight": weight,
    }
    annotated = messages.selectExpr(
        *MESSAGE_ID_COLUMNS,
        f"{block_id_sql('msg_offset', block_bits)} AS block",
        *(f"bigint({sql}) AS {name}" for name, sql in columns.items()),
    )

    def summarize_block(key: tuple, rows: pa.Table) -> pa.Table:
        steps = Block(rows.drop_columns(list(_BLOCK_KEY))).steps(limits_rise)
        return _table_with_block_key(
            key, {name: [values] for name, values in steps._asdict().items()}
        )

    def split_block(key: tuple, rows: pa.Table, state: pa.Table) -> pa.Table:
        block = Block(rows.drop_columns(list(_BLOCK_KEY)))
        return _table_with_block_key(
            key,
            block.pieces(
                state["entering_limit"][0].as_py(), state["runs_before"][0].as_py()
            ),
        )

    step_schema = ", ".join(f"{name} array<bigint>" for name in StepFunction._fields)
    steps = annotated.groupBy(*_BLOCK_KEY).applyInArrow(
        summarize_block, f"{_BLOCK_KEY_SCHEMA}, {step_schema}"
    )
    sorted_steps = steps.repartition(*PARTITION_KEY).sortWithinPartitions(*_BLOCK_KEY)
    incoming_states = sorted_steps.mapInArrow(
        _propagate_run_state,
        f"{_BLOCK_KEY_SCHEMA}, entering_limit bigint, runs_before bigint",
    )
    segments = (
        annotated.groupBy(*_BLOCK_KEY)
        .cogroup(incoming_states.groupBy(*_BLOCK_KEY))
        .applyInArrow(
            split_block,
            f"""{_BLOCK_KEY_SCHEMA}, run_no bigint, run_limit bigint, first_offset bigint, last_offset bigint,
            messages bigint, weight bigint, forced boolean""",
        )
    )
    return aggregate(
        segments,
        [*PARTITION_KEY, "run_no"],
        run_limit="max(run_limit)",
        first_offset="min(first_offset)",
        next_offset="max(last_offset) + 1",
        messages_read="sum(messages)",
        weight="sum(weight)",
        forced="bool_or(forced)",
    )


def _table_with_block_key(key: tuple, columns: dict) -> pa.Table:
    num_rows = len(next(iter(columns.values())))
    return pa.table(
        {
            name: pa.repeat(value.as_py(), num_rows)
            for name, value in zip(_BLOCK_KEY, key)
        }
        | columns
    )


def _propagate_run_state(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Propagate the open run's limit and the completed run count across each partition's blocks."""
    current_partition = None
    limit = NONE
    completed_runs = 0
    for batch in batches:
        limits, run_counts = [], []
        for row_index, key in enumerate(batch.select(PARTITION_KEY).to_pylist()):
            if key != current_partition:
                current_partition = key
                limit = NONE
                completed_runs = 0
            limits.append(limit)
            run_counts.append(completed_runs)
            limit, completed_in_block = StepFunction(
                *(
                    np.asarray(batch[name][row_index].values)
                    for name in StepFunction._fields
                )
            ).apply(limit)
            completed_runs += completed_in_block
        state_columns = {
            "entering_limit": pa.array(limits, pa.int64()),
            "runs_before": pa.array(run_counts, pa.int64()),
        }
        yield pa.record_batch(
            {name: batch[name] for name in _BLOCK_KEY} | state_columns
        )
