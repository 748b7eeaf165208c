"""What the streaming jobs keep between micro-batches, run inside Python workers.

This module imports only numpy, pandas, pyarrow and Spark's processor interface and is shipped to executors by value with
the query that uses it, so executors need no copy of the package installed.  Times are microseconds; ``NO_TIME``
stands for none.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from eventide.operators import fold_kernel

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_TIME = -(1 << 62)
KEPT, LATE, REJECTED, POSITION, CLOSED, OPEN = "kept", "late", "rejected", "position", "closed", "open"
# A total's row in the columns that describe a single record.
NO_RECORD = {"partition": 0, "offset": 0, "value": None, "timestamp_us": NO_TIME, "reject_reason": None}
# A chunk's accepted records as they are packed for a share: one row for each key and window, its records in lists.  ``back`` counts
# from a record to the chunk's last offset; ``is_late`` tells records that were late by their own chunk already.
RECORDS = [
    ("key", pa.string()),
    ("window_us", pa.int64()),
    ("is_late", pa.bool_()),
    ("back", pa.list_(pa.int32())),
    ("business_value", pa.list_(pa.float32())),
]
# What late records need besides.  ``met_us`` is the stream time a record met inside its chunk.
LATE_RECORDS = [("timestamp_us", pa.list_(pa.int64())), ("met_us", pa.list_(pa.int64()))]
REJECTS = pa.schema(
    [("key", pa.string()), ("offset", pa.int64()), ("timestamp_us", pa.int64()), ("reject_reason", pa.string()), ("value", pa.string())]
)
OUTCOMES = pa.schema(
    [
        ("kind", pa.string()),
        ("key", pa.string()),
        ("window_us", pa.int64()),
        ("partition", pa.int32()),
        ("offset", pa.int64()),
        ("value", pa.string()),
        ("timestamp_us", pa.int64()),
        ("reject_reason", pa.string()),
        ("stream_us", pa.int64()),
        ("total_value", pa.float64()),
    ]
)
OUTPUT_ROWS = 100_000  # in a frame


class StreamTime(StatefulProcessor):
    """Walks one log partition in offset order and carries its position and stream time along.

    Records at or before the position are copies and are dropped.  Each other record leaves with the stream time before
    and after it; the last one of a micro-batch is marked.  Only records with an ``event_us`` move stream time.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.position = handle.getValueState("position", "last_offset long, stream_us long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        last, stream = self.position.get() if self.position.exists() else (None, NO_TIME)
        frame = pd.concat(rows, ignore_index=True)
        if last is not None:
            frame = frame[frame["offset"] > last]
        frame = frame.drop_duplicates("offset").sort_values("offset", ignore_index=True)
        if frame.empty:
            return
        after = np.maximum.accumulate(np.concatenate([[stream], frame["event_us"].to_numpy("i8")]))
        self.position.update((int(frame["offset"].iloc[-1]), int(after[-1])))
        is_last = np.arange(len(frame)) == len(frame) - 1
        yield frame.assign(prev_us=after[:-1], stream_us=after[1:], is_last=is_last)


class FirstSight(StatefulProcessor):
    """Passes each record of one slot of a log partition once: those at or before the slot's last offset are copies."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.position = handle.getValueState("position", "last_offset long")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        frame = pd.concat(rows, ignore_index=True)
        if self.position.exists():
            frame = frame[frame["offset"] > self.position.get()[0]]
        if len(frame):
            self.position.update((int(frame["offset"].max()),))
            yield frame.drop_duplicates("offset")


def _records_schema(show_late: bool) -> pa.Schema:
    return pa.schema(RECORDS + LATE_RECORDS * show_late)


def _packed(rows: pa.Table, share: np.ndarray, shares: int) -> list[bytes | None]:
    """The rows of each share, in bytes; ``share`` ascends."""
    ends = np.searchsorted(share, np.arange(shares + 1))
    batch = pa.RecordBatch.from_arrays([_whole(c) for c in rows.columns], schema=rows.schema)
    return [batch.slice(a, b - a).serialize().to_pybytes() if a < b else None for a, b in zip(ends[:-1], ends[1:])]


def _unpacked(packed: bytes, schema: pa.Schema) -> pa.RecordBatch:
    return pa.ipc.read_record_batch(pa.py_buffer(packed), schema)


def _whole(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def chunk_packer(window_us: int, shares: int, show_late: bool):
    """A function that puts one chunk of a log partition in offset order and packs its records for their shares.

    Copies inside the chunk are dropped.  Every share gets one row, also without records, so that it learns how far
    the chunk reaches and the largest event time in it.
    """
    schema = _records_schema(show_late)

    def pack(chunk):
        _, firsts = np.unique(chunk["offset"].to_numpy(), return_index=True)
        chunk = chunk.take(firsts)
        accepted, at = pc.is_null(chunk["reject_reason"]).to_numpy(), chunk["timestamp_us"].to_numpy()
        stream = np.maximum.accumulate(np.concatenate([[NO_TIME], np.where(accepted, at, NO_TIME)]))
        share, window = chunk["share"].to_numpy(), at - at % window_us
        is_late = window + window_us <= stream[:-1]

        rejected = np.flatnonzero(~accepted)
        rejected = rejected[np.argsort(share[rejected], kind="stable")]
        rejects = chunk.select(REJECTS.names).take(rejected).cast(REJECTS)

        # Sorting is stable, so each list keeps the order of offsets.
        key = _whole(chunk["key"]).dictionary_encode().indices.fill_null(-1).to_numpy()
        rows = np.flatnonzero(accepted & (show_late | ~is_late))
        rows = rows[np.lexsort((is_late[rows], window[rows], key[rows], share[rows]))]
        same = [column[rows[1:]] == column[rows[:-1]] for column in (share, key, window, is_late)]
        starts = np.flatnonzero(np.concatenate([[True], ~np.logical_and.reduce(same)])) if len(rows) else rows
        ends, first = pa.array(np.append(starts, len(rows)), pa.int32()), rows[starts]
        offset = chunk["offset"].to_numpy()
        lists = {
            "back": (offset[-1] - offset).astype("i4"),
            "business_value": chunk["business_value"].to_numpy(),
            "timestamp_us": at,
            "met_us": stream[:-1],
        }
        columns = [chunk["key"].take(first), window[first], is_late[first]]
        columns += [pa.ListArray.from_arrays(ends, pa.array(lists[name][rows])) for name in schema.names[3:]]
        return pa.table(
            {
                "share": pa.array(np.arange(shares), pa.int32()),
                "partition": pa.array([chunk["partition"][0].as_py()] * shares, pa.int32()),
                "last_offset": pa.array([int(offset[-1])] * shares, pa.int64()),
                "stream_us": pa.array([int(stream[-1])] * shares, pa.int64()),
                "records": pa.array(_packed(pa.table(columns, schema=schema), share[first], shares), pa.binary()),
                "rejects": pa.array(_packed(rejects, share[rejected], shares), pa.binary()),
            }
        )

    return pack


def _outcomes(kind: str, count: int, **columns) -> pa.Table:
    """Rows about single records; columns that are not given hold no time, no text or zero."""
    absent = {"kind": kind, "value": None, "reject_reason": None, "window_us": NO_TIME, "stream_us": NO_TIME, "total_value": 0.0}
    filled = [columns[f.name] if f.name in columns else pa.repeat(pa.scalar(absent[f.name], f.type), count) for f in OUTCOMES]
    return pa.table(filled, schema=OUTCOMES)


def _frames(table: pa.Table) -> Iterator[pd.DataFrame]:
    for at in range(0, table.num_rows, OUTPUT_ROWS):
        yield table.slice(at, OUTPUT_ROWS).to_pandas()


class WindowTotals(StatefulProcessor):
    """Holds the open windows of one share of all keys and windows, and emits each total when its window closes.

    Every share learns the position of every log partition, chunk by chunk, and judges by it which of its records are copies
    or late.  Windows close by the smallest stream time of the partitions
    with accepted records, but none does while a partition of ``end_offsets`` without any has not been read to its
    end.  State holds open windows and positions only.  A record whose window this share has closed already (its
    partition was not known by then) is left out, so a total that is out never changes.
    """

    held = pa.schema([("key", pa.string()), ("window_us", pa.int64()), ("total_value", pa.float64())])
    held_ddl = "key string, window_us long, total_value double"

    def __init__(self, window_us: int, end_offsets: dict[int, int], show_open: bool, show_late: bool):
        self.window_us, self.end_offsets, self.show_open, self.show_late = window_us, end_offsets, show_open, show_late

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.positions = handle.getListState("positions", "partition int, last_offset long, stream_us long")
        self.closing = handle.getValueState("closing", "closing_us long")
        self.windows = handle.getListState("windows", self.held_ddl)

    def closing_time(self, known: dict[int, tuple[int, int]], before: int) -> int:
        """The time up to which windows are closed, given the positions of all partitions."""
        for partition, end in self.end_offsets.items():
            last, stream = known.get(partition, (None, NO_TIME))
            if stream == NO_TIME and (last is None or last < end):
                return before
        return max([before, min((us for _, us in known.values() if us != NO_TIME), default=NO_TIME)])

    def merged(self, rows: pa.Table) -> pa.Table:
        """One row for each key and window.  Rows are added in their order, so a repeated micro-batch gives the same bits."""
        sums = rows.group_by(["key", "window_us"], use_threads=False).aggregate([("total_value", "sum")])
        return sums.select(["key", "window_us", "total_value_sum"]).rename_columns(self.held.names)

    def totals(self, windows: pa.Table) -> pa.Table:
        """``key, window_us, total_value`` of the given windows."""
        return windows

    def added(self, groups: pa.RecordBatch, group: np.ndarray, records: dict[str, np.ndarray]) -> pa.Table:
        """What kept records of one chunk add to the held windows; ``group`` is each record's row in ``groups``."""
        some = np.flatnonzero(np.bincount(group, minlength=groups.num_rows))
        sums = np.bincount(group, records["business_value"], groups.num_rows)[some]
        return pa.table([groups["key"].take(pa.array(some)), groups["window_us"].take(pa.array(some)), sums], schema=self.held)

    def _judged(self, chunk, last: int, stream: int, before: int) -> tuple[pa.Table, pa.Table]:
        """What a chunk's records add to the held windows, and the late ones."""
        groups = _unpacked(chunk.records, _records_schema(self.show_late))
        group = np.repeat(np.arange(groups.num_rows), groups["back"].value_lengths().to_numpy())
        records = {name: groups[name].flatten().to_numpy() for name in groups.schema.names[3:]}
        records["offset"] = chunk.last_offset - records.pop("back").astype("i8")
        records["partition"] = np.full(len(group), chunk.partition, "i4")
        end = groups["window_us"].to_numpy() + self.window_us
        is_late = groups["is_late"].to_numpy(zero_copy_only=False) | (end <= stream)

        def those(wanted: np.ndarray):
            chosen = np.flatnonzero(wanted[group] & (records["offset"] > last))
            return group[chosen], {name: column[chosen] for name, column in records.items()}

        kept = self.added(groups, *those(~is_late & (end > before)))
        if not self.show_late:
            return kept, OUTCOMES.empty_table()
        group, late = those(is_late)
        late["stream_us"] = np.maximum(late.pop("met_us"), stream)
        late["total_value"] = late.pop("business_value").astype("f8")
        late |= {name: groups[name].take(pa.array(group)) for name in ("key", "window_us")}
        return kept, _outcomes(LATE, len(group), **late)

    def _rejected(self, chunk, last: int) -> pa.Table:
        """A chunk's rejected records that are no copies."""
        rows = pa.Table.from_batches([_unpacked(chunk.rejects, REJECTS)])
        rows = rows.filter(pc.greater(rows["offset"], last))
        columns = dict(zip(rows.column_names, rows.columns))
        return _outcomes(REJECTED, rows.num_rows, partition=np.full(rows.num_rows, chunk.partition, "i4"), **columns)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known = {p: (last, stream) for p, last, stream in (self.positions.get() if self.positions.exists() else ())}
        before = self.closing.get()[0] if self.closing.exists() else NO_TIME
        held = list(zip(*self.windows.get())) if self.windows.exists() else [()] * len(self.held)
        parts, aside = [pa.table([pa.array(c, f.type) for c, f in zip(held, self.held)], schema=self.held)], []
        chunks = [chunk for frame in rows for chunk in frame.itertuples(index=False)]
        chunks.sort(key=lambda c: (c.partition, c.last_offset), reverse=True)
        while chunks:
            chunk = chunks.pop()
            last, stream = known.get(chunk.partition, (-1, NO_TIME))
            if chunk.records:
                kept, late = self._judged(chunk, last, stream, before)
                parts.append(kept)
                aside.append(late)
            if chunk.rejects:
                aside.append(self._rejected(chunk, last))
            if not chunks or sum(map(len, aside)) >= OUTPUT_ROWS:
                yield from _frames(pa.concat_tables([OUTCOMES.empty_table(), *aside]))
                aside = []
            known[int(chunk.partition)] = (max(last, int(chunk.last_offset)), max(stream, int(chunk.stream_us)))
        self.positions.put([(p, *at) for p, at in known.items()])
        windows, closing = self.merged(pa.concat_tables(parts)), self.closing_time(known, before)
        is_closed = pc.less_equal(pc.add(windows["window_us"], self.window_us), closing)
        still_open = windows.filter(pc.invert(is_closed))
        if still_open.num_rows:
            self.windows.put(list(zip(*(c.to_pylist() for c in still_open.columns))))
        elif parts[0].num_rows:
            self.windows.clear()
        if closing != before:
            self.closing.update((int(closing),))
            yield pd.DataFrame({"kind": [POSITION], "key": [None], "window_us": [NO_TIME], "total_value": [0.0]}).assign(
                stream_us=closing, **NO_RECORD
            )
        for kind, part in ((CLOSED, windows.filter(is_closed)), (OPEN, still_open if self.show_open else still_open[:0])):
            for frame in _frames(self.totals(part)):
                yield frame.assign(kind=kind, stream_us=closing, **NO_RECORD)


class OrderedWindowTotals(WindowTotals):
    """Totals by 32-bit addition in (partition, offset) order.  Partitions arrive interleaved, so a
    window's values are held until it closes."""

    held = pa.schema(
        [
            ("key", pa.string()),
            ("window_us", pa.int64()),
            ("partition", pa.int32()),
            ("offset", pa.int64()),
            ("business_value", pa.float32()),
        ]
    )
    held_ddl = "key string, window_us long, partition int, offset long, business_value float"

    def added(self, groups: pa.RecordBatch, group: np.ndarray, records: dict[str, np.ndarray]) -> pa.Table:
        rows = [groups[name].take(pa.array(group)) for name in ("key", "window_us")]
        return pa.table(rows + [records[name] for name in self.held.names[2:]], schema=self.held)

    def merged(self, rows: pa.Table) -> pa.Table:
        return rows

    def totals(self, windows: pa.Table) -> pa.Table:
        if not windows.num_rows:
            return pa.table([[], [], []], schema=WindowTotals.held)
        rows = windows.sort_by([(c, "ascending") for c in ("key", "window_us", "partition", "offset")])
        key, window = rows["key"].combine_chunks().dictionary_encode().indices.to_numpy(), rows["window_us"].to_numpy()
        firsts = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (window[1:] != window[:-1])]))
        sums = fold_kernel.segmented_float32_sums(rows["business_value"].to_numpy(), firsts, np.float32(0))
        return rows.select(["key", "window_us"]).take(firsts).append_column("total_value", pa.array(sums.astype("f8")))
