"""The brute-force rule as a stateful stream.

Each address keeps its failed logins in blocks of an hour, with the state in which the rule leaves every block.  A
micro-batch changes only the blocks that it brings logins for; from there on the rule is run again until it leaves a block
as before.  So lines may arrive late and in any order: a match that they make possible is emitted, one that they prove wrong is
withdrawn, and the cost follows the new lines, not the history.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from lurelake.functions.ip import is_private_ip
from lurelake.operators.enrich import enrich_geo
from lurelake.operators.normalize import classify_event, drop_noise
from lurelake.sources.sensor import honeypot_lines, lines_to_raw

# The stateful processor travels with its job, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
CHANGES = "event_id long, src_ip string, ts timestamp, change int"
HOUR, SECOND = 3_600_000_000, 1_000_000
#: Time of the last match where there is none.
NEVER = -(2**62)


class FailedLogins(StatefulProcessor):
    """Turns an address's new logins into changes of its matches: 1 for a new one, -1 for one withdrawn."""

    def __init__(self, attempts: int, within_seconds: int, quiet_seconds: int):
        self.attempts, self.within, self.quiet = attempts, within_seconds * SECOND, quiet_seconds * SECOND

    def init(self, handle: StatefulProcessorHandle) -> None:
        # A block's logins as pairs of time and event, its matches in the same form, and the rule's state behind it:
        # times that still count, and that of the last match.
        self.blocks = handle.getMapState("blocks", "hour long", "logins binary, matches binary, counted binary, last long")
        # Where logins without a time of their own are, as an earlier copy moves them.
        self.moving = handle.getMapState("moving", "event_id long", "at long")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        added, removed = {}, {}
        for new in rows:
            for event, at, timed in zip(new["event_id"].tolist(), new["at"].tolist(), new["timed"].tolist(), strict=True):
                if not timed:
                    before = self.moving.getValue((event,))
                    if before is not None and before[0] <= at:
                        continue
                    if before is not None:
                        removed.setdefault(before[0] // HOUR, set()).add((before[0], event))
                        added.get(before[0] // HOUR, set()).discard((before[0], event))
                    self.moving.updateValue((event,), (at,))
                added.setdefault(at // HOUR, set()).add((at, event))
        if not added:
            return
        hours = sorted({k[0] for k in self.blocks.keys()} | set(added))
        changed = set(added) | set(removed)
        first = hours.index(min(changed))
        counted, last = [], NEVER
        if first:
            _, _, counted, last = self.blocks.getValue((hours[first - 1],))
            counted = unpacked(counted)[:, 0].tolist()
        changes = []
        for hour in hours[first:]:
            block = self.blocks.getValue((hour,))
            logins, matches, old_counted, old_last = block or (b"", b"", b"", NEVER)
            if hour in changed:
                now = (set(map(tuple, unpacked(logins).tolist())) - removed.get(hour, set())) | added.get(hour, set())
                logins = packed(sorted(now))
            found, counted, last = self.run(unpacked(logins).tolist(), counted, last)
            after = packed([(t, 0) for t in counted])
            if hour > max(changed) and (after, last) == (old_counted, old_last) and packed(found) == matches:
                break
            old = set(map(tuple, unpacked(matches).tolist()))
            changes += [(event, at, 1) for at, event in set(found) - old] + [(event, at, -1) for at, event in old - set(found)]
            self.blocks.updateValue((hour,), (logins, packed(found), after, last))
        if changes:
            event, at, change = zip(*changes, strict=True)
            yield pd.DataFrame({"event_id": event, "src_ip": key[0], "ts": pd.to_datetime(np.array(at), unit="us"), "change": np.array(change, np.int32)})

    def run(self, logins: list, counted: list, last: int) -> tuple[list, list, int]:
        """Matches among a block's logins, and the rule's state after them."""
        found = []
        for at, event in logins:
            counted = [t for t in counted if t > at - self.within] + [at]
            if len(counted) >= self.attempts:
                counted = []
                if at >= last + self.quiet:
                    found.append((at, event))
                    last = at
        return found, counted, last

    def close(self) -> None:
        pass


def packed(pairs: list) -> bytes:
    return np.array(pairs, np.int64).reshape(-1, 2).tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(-1, 2)


def failed_logins(lines: DataFrame) -> DataFrame:
    """``src_ip, event_id, at, timed`` of each login attempt in a stream of sensor lines; ``timed`` if the line has a time of its own."""
    logins = drop_noise(lines_to_raw(honeypot_lines(lines))).where(classify_event(F.col("eventid")) == "login_attempt")
    return logins.select("src_ip", "event_id", F.unix_micros("ts").alias("at"), (F.col("ts") != F.col("ingest_ts")).alias("timed"))


def run_brute_force_stream(lines: DataFrame, path: str, checkpoint: str, attempts: int = 5, within_seconds: int = 600, quiet_seconds: int = 1800, trigger: dict | None = None):
    """Write changes of brute-force matches to ``path`` while sensor lines arrive; returns the query.

    :func:`current_matches` reads them.  State is kept for as long as the stream runs, since any line may still be delivered late.
    The session's state store must be RocksDB (``spark.sql.streaming.stateStore.providerClass``).
    """
    processor = FailedLogins(attempts, within_seconds, quiet_seconds)
    changes = failed_logins(lines).groupBy("src_ip").transformWithStateInPandas(processor, CHANGES, "Append", "None")
    return changes.writeStream.format("parquet").option("path", path).option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True})).start()


def current_matches(changes: DataFrame, geo_ranges: DataFrame, attempts: int = 5) -> DataFrame:
    """The matches that stand, with the country of each address."""
    standing = changes.groupBy("event_id", "src_ip", "ts").agg(F.sum("change").alias("n")).where("n > 0")
    placed = enrich_geo(standing.withColumn("is_private_ip", is_private_ip(F.col("src_ip"))), geo_ranges)
    return placed.select("event_id", "src_ip", "ts", F.lit(attempts).cast("long").alias("attempts"), "country_name")
