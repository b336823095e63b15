"""The wait between two accepted attempts of one key, decided for all keys at once.

An attempt is accepted when the last accepted one lies far enough back, so each decision depends on the
one before. To decide them in parallel, a key's time is cut into stretches of some days:

1. Each stretch is folded into a small table: where an accepted attempt before the stretch lets the next
   one begin, and which attempt is then the last accepted inside. Entries that lead to the same end share
   a row.
2. Only these tables are read in order, key by key. That gives the clock at the start of every stretch.
3. Each stretch marks its accepted attempts from its clock.

A task holds the times of one stretch of one key, never all of a key's attempts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchday.session import materialize

MICROS_PER_HOUR = 3_600_000_000
STRETCH_DAYS = 8
#: A clock that lets every attempt pass.
FREE = -(1 << 62)


def _starts(table: pa.Table, keys: list[str]) -> np.ndarray:
    """Row numbers at which a new combination of `keys` begins, and the number of rows."""
    changed = np.zeros(max(table.num_rows - 1, 0), dtype=bool)
    for name in keys:
        column = table[name].combine_chunks()
        differs = pc.fill_null(pc.not_equal(column[1:], column[:-1]), False).to_numpy(zero_copy_only=False)
        absent = column.is_null().to_numpy(zero_copy_only=False)
        changed |= differs | (absent[1:] != absent[:-1])
    return np.concatenate([[0], np.flatnonzero(changed) + 1, [table.num_rows]])


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole groups from rows sorted by `keys`, each with the row numbers where its groups start."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        edge = _starts(pa.Table.from_batches([held[-2].slice(held[-2].num_rows - 1), batch] if len(held) > 1 else [batch]), keys)
        if len(edge) == 2:
            continue
        table = pa.Table.from_batches(held)
        starts = _starts(table, keys)
        yield table.slice(0, starts[-2]), starts[:-1]
        held = table.slice(starts[-2]).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, _starts(table, keys)


def _chains(table: pa.Table, starts: np.ndarray, gap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Times, each attempt's group, and the next attempt that may follow it (itself, if none in its group)."""
    at = table["at"].to_numpy()
    group = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    # Groups lie one after the other on a single time line, so one search serves them all.
    inner = at - table["begins"].to_numpy()
    line = inner + group * (inner.max() + 2 * gap)
    following = np.searchsorted(line, line + gap)
    inside = following < starts[group + 1]
    return at, group, np.where(inside, following, np.arange(len(at)))


def _fold(batches: Iterator[pa.RecordBatch], keys: list[str], gap: int) -> Iterator[pa.RecordBatch]:
    """Per stretch, rows of `upto` and `clock`: a next attempt due at most at `upto` leaves the clock at `clock`."""
    for table, starts in whole_groups(batches, keys):
        at, group, end = _chains(table, starts, gap)
        while (end[end] != end).any():
            end = end[end]
        first_day = at < table["begins"].to_numpy() + gap
        entry = first_day.copy()
        entry[starts[:-1]] = True
        entry[1:] |= first_day[:-1] & (group[1:] == group[:-1])
        rows = np.flatnonzero(entry)
        last = np.append((end[rows][1:] != end[rows][:-1]) | (group[rows][1:] != group[rows][:-1]), True)
        rows = rows[last]
        out = table.select(keys).take(pa.array(rows))
        out = out.append_column("upto", pa.array(at[rows])).append_column("clock", pa.array(at[end[rows]]))
        yield from out.combine_chunks().to_batches()


def _enter(batches: Iterator[pa.RecordBatch], keys: list[str], gap: int) -> Iterator[pa.RecordBatch]:
    """Per stretch, the clock `entry` at its start; rows come sorted by key, stretch and `upto`."""
    holder, stretch, clock, passed = None, None, FREE, False
    for batch in batches:
        key_columns = [batch.column(k).to_pylist() for k in keys]
        rows, entries = [], []
        for row, (*key, here, upto, exit_clock) in enumerate(zip(
                *key_columns, *(batch.column(c).to_pylist() for c in ("stretch", "upto", "clock")))):
            if key != holder:
                holder, stretch, clock = key, None, FREE
            if here != stretch:
                stretch, passed = here, False
                rows.append(row)
                entries.append(clock)
            if not passed and clock + gap <= upto:
                clock, passed = exit_clock, True
        out = batch.select([*keys, "stretch"]).take(pa.array(rows, pa.int64()))
        yield pa.RecordBatch.from_arrays([*out.columns, pa.array(entries, pa.int64())], [*keys, "stretch", "entry"])


def _mark(batches: Iterator[pa.RecordBatch], keys: list[str], gap: int) -> Iterator[pa.RecordBatch]:
    """All attempts with `accepted`, from each stretch's `entry`."""
    for table, starts in whole_groups(batches, keys):
        at, group, following = _chains(table, starts, gap)
        accepted = np.zeros(len(at), dtype=bool)
        due = at >= table["entry"].to_numpy() + gap
        firsts = np.flatnonzero(due & ~np.append(False, due[:-1] & (group[1:] == group[:-1])))
        while len(firsts):
            accepted[firsts] = True
            firsts = following[firsts][following[firsts] != firsts]
        out = table.select(["request_id", *keys[:-1]]).append_column("accepted", pa.array(accepted))
        yield from out.combine_chunks().to_batches()


def cooldown_chain(attempts: DataFrame, seeds: DataFrame, keys: list[str], hours: int = 24) -> DataFrame:
    """Whether each attempt is accepted: `request_id`, the keys and `accepted`.

    `attempts` has the keys, `request_id` and its time `at`; attempts at the same time count in order of
    `request_id`. `seeds` has the keys and `clock`, the last accepted time before the attempts, with at
    most one row per key. An attempt exactly `hours` after the last accepted one is accepted.
    """
    gap = hours * MICROS_PER_HOUR
    length = max(STRETCH_DAYS * 24, hours) * MICROS_PER_HOUR
    micros = lambda c: F.unix_micros(F.col(c).cast("timestamp"))
    rows = attempts.select(*keys, "request_id", micros("at").alias("at")).join(
        seeds.select(*keys, (micros("clock") + gap).alias("from")), keys, "left")
    stretch = F.floor(F.col("at") / length).cast("long")
    rows = materialize(rows.withColumn("stretch", stretch).withColumn("begins", F.col("stretch") * length))
    early = F.coalesce(F.col("at") < F.col("from"), F.lit(False))
    group = [*keys, "stretch"]
    types = {f.name: f.dataType.simpleString() for f in rows.schema}
    named = ", ".join(f"`{k}` {types[k]}" for k in group)
    decided = ", ".join(f"`{k}` {types[k]}" for k in ["request_id", *keys])
    # Attempts too soon after the seed are out; the first one left of each key starts its chain.
    chain = rows.where(~early).select(*group, "request_id", "at", "begins")
    folded = (chain.select(*group, "at", "begins").repartition(*group).sortWithinPartitions(*group, "at")
              .mapInArrow(lambda b: _fold(b, group, gap), f"{named}, upto long, clock long"))
    entries = (folded.repartition(*keys).sortWithinPartitions(*group, "upto")
               .mapInArrow(lambda b: _enter(b, keys, gap), f"{named}, entry long"))
    marked = (chain.join(entries, group).repartition(*group).sortWithinPartitions(*group, "at", "request_id")
              .mapInArrow(lambda b: _mark(b, group, gap), f"{decided}, accepted boolean"))
    return marked.unionByName(rows.where(early).select("request_id", *keys, F.lit(False).alias("accepted")))
