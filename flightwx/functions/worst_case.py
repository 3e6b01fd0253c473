"""Worst forecast values of many ticks at once, on the columns of one Arrow batch.

A forecast's change groups are folded in message order. All rows take a step
together: first their main group, then their first change group, and so on.
The rules are those of ``taf.group_grade`` for flights of 0 to 5 hours.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from flightwx.functions.taf import BECMG, START_WINDOW_HOURS, TEMPO

HOUR = 3_600_000_000  # in microseconds, as Arrow holds Spark's timestamps
TICK = HOUR // 6
LINES_AT_ONCE = 500  # a line has up to 70 spans
FLIGHT_HOURS = range(6)
MISSING = np.iinfo(np.int32).max  # above every value, so that a minimum passes it over
NO_TIME = np.iinfo(np.int64).min // 4


def _numbers(column: pa.Array, missing: int, kind: pa.DataType) -> np.ndarray:
    return pc.fill_null(column.cast(kind), missing).to_numpy(zero_copy_only=False)


def worst_values(t: np.ndarray, groups: pa.Array, line: np.ndarray) -> dict[str, np.ndarray]:
    """``vis``, ``ceil`` and ``base`` as arrays of one row per tick and one column per flight length.

    ``line`` tells which entry of ``groups`` holds for each tick of ``t``.
    """
    sizes = _numbers(pc.list_value_length(groups), 0, pa.int64())
    first = (np.cumsum(sizes) - sizes)[line]
    sizes = sizes[line]
    flat = groups.flatten()
    kind = pc.struct_field(flat, "kind")
    tempo, becmg = (pc.fill_null(pc.equal(kind, k), False).to_numpy(zero_copy_only=False) for k in (TEMPO, BECMG))
    start, end = (_numbers(pc.struct_field(flat, c), NO_TIME, pa.int64()) for c in ("s", "e"))
    given = {c: _numbers(pc.struct_field(flat, c), MISSING, pa.int32()) for c in ("vis", "ceil", "low")}

    ends = t[:, None] + np.array(FLIGHT_HOURS) * HOUR
    main = {c: np.full(len(t), MISSING, np.int32) for c in given}
    worst = {c: np.full(ends.shape, MISSING, np.int32) for c in ("vis", "ceil")}
    changes = []
    for step in range(int(sizes.max(initial=0))):
        rows = np.flatnonzero(sizes > step)
        g = first[rows] + step
        s, e, at, until = start[g][:, None], end[g][:, None], t[rows][:, None], ends[rows]
        near = np.abs(at - at % HOUR - s) <= START_WINDOW_HOURS * HOUR
        usable = near & (s != NO_TIME) & (e != NO_TIME)
        covers = usable & (s <= at) & (e >= until)
        if step == 0:
            for c, v in given.items():
                main[c][rows] = v[g]
            for c in worst:
                worst[c][rows] = np.where(covers, given[c][g][:, None], MISSING)
            known = {c: v != MISSING for c, v in worst.items()}
            continue
        is_tempo, is_becmg = tempo[g][:, None], becmg[g][:, None]
        touches = usable & (((s < until) & (e > at)) | ((s >= at) & (e <= until)))
        over = usable & is_becmg & (e <= at)
        some = (is_tempo & touches) | (usable & is_becmg & (s < until))
        for c in worst:
            value = given[c][g][:, None]
            lower = value < main[c][rows][:, None]
            whole = (value != MISSING) & (over | (is_tempo & covers & lower))
            now = worst[c][rows]
            worst[c][rows] = np.where(whole, value, np.where(some & lower, np.minimum(now, value), now))
        changes.append((rows, given["low"][g][:, None], is_tempo & covers, over))
    if len(sizes) and sizes.max():
        for c in worst:
            worst[c][~known[c]] = MISSING

    # The base follows the ceiling of a change group that applies, else the main group's lowest layer.
    ceil = worst["ceil"]
    base = np.minimum(ceil, main["low"][:, None])
    replaced = np.zeros(ceil.shape, bool)
    for rows, low, tempo_covers, over in changes:
        replaced[rows] |= over | (tempo_covers & (np.minimum(ceil[rows], low) < base[rows]))
    worst["base"] = np.where(replaced | (ceil == MISSING), ceil, base)
    return worst


def _with_columns(columns: dict[str, pa.Array], worst: dict[str, np.ndarray]) -> pa.RecordBatch:
    """``columns`` and the ``taf<h>h_<measure>`` columns of ``worst``."""
    values = {f"taf{h}h_{c}": worst[c][:, h] for h in FLIGHT_HOURS for c in ("vis", "ceil", "base")}
    return pa.RecordBatch.from_pydict(columns | {c: pa.array(v, mask=v == MISSING) for c, v in values.items()})


def with_worst_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch with ``taf<h>h_<measure>`` columns, in place of its ``groups``."""
    for batch in batches:
        t = _numbers(batch.column("time"), NO_TIME, pa.int64())
        worst = worst_values(t, batch.column("groups"), np.arange(len(t)))
        yield _with_columns({c: batch.column(c) for c in batch.schema.names if c != "groups"}, worst)


def hourly_spans(issued: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The line, first tick and last tick of every span in which lines hold: a full hour's tick, or those up to the next.

    A line holds at its issue time and for ``n`` further ticks.
    """
    offset = issued % HOUR
    hours = (offset + n * TICK) // HOUR + 1
    line = np.repeat(np.arange(len(issued)), hours)
    full = (np.arange(len(line)) - np.repeat(np.cumsum(hours) - hours, hours)) * HOUR - offset[line]
    # Ticks are counted from the issue time; -(-a // b) rounds up.
    on = -(-full // TICK), full // TICK
    between = full // TICK + 1, -(-(full + HOUR) // TICK) - 1
    line = np.concatenate([line, line])
    start = np.maximum(np.concatenate([on[0], between[0]]), 0)
    end = np.minimum(np.concatenate([on[1], between[1]]), n[line])
    kept = np.flatnonzero(start <= end)
    kept = kept[np.lexsort((start[kept], line[kept]))]
    line = line[kept]
    return line, issued[line] + start[kept] * TICK, issued[line] + end[kept] * TICK


def spans_with_worst_values(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ``hourly_spans`` of each batch's lines with their worst values; groups are sent here once a line."""
    for batch in batches:
        for k in range(0, batch.num_rows, LINES_AT_ONCE):
            part = batch.slice(k, LINES_AT_ONCE)
            issued, n = (_numbers(part.column(c), 0, pa.int64()) for c in ("time", "n"))
            line, start, end = hourly_spans(issued, n)
            own = {c: part.column(c).take(pa.array(line)) for c in ("icao", "taf_msg")}
            times = {c: pa.array(v).cast(pa.timestamp("us")) for c, v in (("time", start), ("until", end))}
            yield _with_columns(own | times, worst_values(start, part.column("groups"), line))
