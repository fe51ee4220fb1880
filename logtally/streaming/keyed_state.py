"""State per key that a function of the caller's keeps up to date, in Spark's own state store."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logtally.streaming.jobs import start_job

#: Takes new rows of a key and its state before (None for a new key), and returns the state after.
#: States are tuples in the order of the state's schema.
UpdateFunction = Callable[[pd.DataFrame, tuple | None], tuple]

SESSION_STATE = "starts array<bigint>, ends array<bigint>, messages array<bigint>"


def update_state(rows: DataFrame, by: list[str], update: UpdateFunction, state_schema: str) -> DataFrame:
    """Fold the rows of a stream into the state of their keys: ``by`` and the new states.

    Each micro-batch gives one row for every key that it holds. A key's rows reach ``update`` in
    pieces of bounded size, in no particular order, so it must not depend on how they are cut.
    """
    keys = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in by)
    names = [part.strip().split(" ")[0] for part in state_schema.split(", ")]

    def fold(key: tuple, pieces: Iterator[pd.DataFrame], stored) -> Iterator[pd.DataFrame]:
        state = stored.get if stored.exists else None
        for piece in pieces:
            state = update(piece, state)
        stored.update(state)
        yield pd.DataFrame([[*key, *state]], columns=[*by, *names])

    return rows.groupBy(*by).applyInPandasWithState(fold, f"{keys}, {state_schema}", state_schema, "append", "NoTimeout")


def keyed_state(
    stream: DataFrame,
    by: list[str],
    update: UpdateFunction,
    state_schema: str,
    output: str,
    checkpoint: str,
    interval_ms: int = 5000,
    available_now: bool = False,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
):
    """Keep the state of every key of a message log, each record once.

    ``by`` names columns of the stream. The states that a micro-batch changed go to
    ``output/epoch=<id>``; ``read_keyed_state`` gives the latest of each key. State never expires and
    is kept in the checkpoint, from which a restart goes on. Of a record that is delivered again,
    the first row that arrives counts; Spark remembers the records for that.

    One task updates the state of a key. ``prepare`` may turn the records into fewer rows before they
    are dealt by key, which spreads the work for a key with very many of them.
    """
    records = stream.dropDuplicates(["topic", "partition", "offset"])
    states = update_state(prepare(records) if prepare else records, by, update, state_schema)

    def process(df: DataFrame, epoch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{output}/epoch={epoch_id}")

    return start_job(states, process, checkpoint, interval_ms, available_now, "keyed_state")


def read_keyed_state(spark: SparkSession, output: str, by: list[str]) -> DataFrame:
    """The latest state of each key."""
    rows = spark.read.parquet(output)
    state = [c for c in rows.columns if c not in (*by, "epoch")]
    latest = rows.groupBy(*by).agg(F.max_by(F.struct(*state), "epoch").alias("_state"))
    return latest.select(*by, *[F.col("_state")[c].alias(c) for c in state])


def partial_sessions(records: DataFrame, by: list[str], gap_us: int) -> DataFrame:
    """Records with ``time_us`` as sessions of what each task has of a key: start, end and messages."""
    keys = ", ".join(f"`{c}` {records.schema[c].dataType.simpleString()}" for c in by)

    def join(pieces: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for piece in pieces:
            piece = piece.sort_values([*by, "time_us"])
            same = (piece[by] == piece[by].shift()).all(axis=1) & (piece["time_us"].diff() <= gap_us)
            first, times = np.flatnonzero(~same.to_numpy()), piece["time_us"].to_numpy()
            after = np.append(first, len(piece))[1:]
            yield piece.iloc[first][by].assign(start_us=times[first], end_us=times[after - 1], messages=after - first)

    return records.select(*by, "time_us").mapInPandas(join, f"{keys}, start_us bigint, end_us bigint, messages bigint")


def session_update(gap_us: int) -> UpdateFunction:
    """A state of sessions: messages of a key that no silence of more than ``gap_us`` parts.

    New rows are ``partial_sessions``. The state lists the start, end and number of messages of each
    session, times in microseconds. A late message counts in its own time and may join two sessions.
    """

    def update(new: pd.DataFrame, state: tuple | None) -> tuple:
        added = (new[c].to_numpy(np.int64) for c in ("start_us", "end_us", "messages"))
        before = (np.asarray(part, np.int64) for part in state or ([], [], []))
        starts, ends, messages = map(np.concatenate, zip(before, added))
        order = np.argsort(starts, kind="stable")
        starts, ends, messages = starts[order], ends[order], messages[order]
        apart = starts[1:] - np.maximum.accumulate(ends)[:-1] > gap_us
        first = np.concatenate([[0], np.flatnonzero(apart) + 1])
        joined = starts[first], np.maximum.reduceat(ends, first), np.add.reduceat(messages, first)
        return tuple(part.tolist() for part in joined)

    return update


def session_rows(states: DataFrame, by: list[str]) -> DataFrame:
    """One row per session: ``by``, ``session_start``, ``session_end`` and ``messages``."""
    session = F.explode(F.arrays_zip("starts", "ends", "messages")).alias("_s")
    return states.select(*by, session).select(
        *by,
        F.timestamp_micros("_s.starts").alias("session_start"),
        F.timestamp_micros("_s.ends").alias("session_end"),
        F.col("_s.messages").alias("messages"),
    )
