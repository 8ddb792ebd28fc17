"""Keyed state in slices of time, so that a call reads only the part of a key's history it needs."""

from __future__ import annotations

import bisect
import datetime as dt
import math
from collections.abc import Iterator

from pyspark.sql.streaming.stateful_processor import StatefulProcessorHandle

#: Slices of time that state is kept in are no longer than this.
SLICE_US = 3_600_000_000
#: Rows at which a slice is cut in two.
SLICE_ROWS = 1000
#: Rows of state that a call holds before it writes back the slices it used longest ago.
HELD_ROWS = 50_000
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    d = t - EPOCH
    return (d.days * 86_400 + d.seconds) * 1_000_000 + d.microseconds


def instant(us: int) -> dt.datetime:
    return EPOCH + dt.timedelta(microseconds=us)


class TimeSlices:
    """Rows [ts_us, seq, ...] of one key, in order; a call reads only the slices of time it asks for.

    Slices are named by the time at which they start. Full ones are cut in two, so a late row costs the
    same however many rows its key has.
    """

    def __init__(self, handle: StatefulProcessorHandle, name: str, columns: str):
        self.stored = handle.getMapState(name, "start bigint", f"rows array<struct<{columns}>>")
        self.index = handle.getValueState(f"{name}_slices", "slices array<bigint>")

    def open(self) -> None:
        """Begin a call: the key may be another one than before."""
        found = self.index.get()
        self.slices = list(found[0]) if found else []
        self.known = list(self.slices)
        self.held, self.changed, self.size = {}, set(), 0

    def rows(self, n: int) -> list:
        """The rows of slice ``n``; valid until the next slice is asked for."""
        rows = self.held.pop(n, None)
        if rows is None:
            i = bisect.bisect_left(self.slices, n)
            there = i < len(self.slices) and self.slices[i] == n
            rows = [list(x) for x in self.stored.getValue((n,))[0]] if there else []
            self.size += len(rows)
            while self.held and self.size > HELD_ROWS:
                self._release(next(iter(self.held)))
        self.held[n] = rows
        return rows

    def _release(self, n: int) -> None:
        rows = self.held.pop(n)
        self.size -= len(rows)
        if n in self.changed:
            self.changed.remove(n)
            if rows:
                self.stored.updateValue((n,), ([tuple(x) for x in rows],))
            elif self.stored.containsKey((n,)):
                self.stored.removeKey((n,))

    def _from(self, ts_us: int) -> int:
        """The place in ``slices`` of the first one that can hold ``ts_us`` or a later time."""
        at = bisect.bisect_right(self.slices, ts_us)
        return at - 1 if at and self.slices[at - 1] // SLICE_US == ts_us // SLICE_US else at

    def add(self, row: list) -> bool:
        """Keep ``row``, unless it is a copy of one that is there."""
        at = self._from(row[0])
        if at == len(self.slices) or self.slices[at] > row[0]:
            start = row[0] // SLICE_US * SLICE_US
            self.slices.insert(at, start)
            self.held.setdefault(start, [])
        n = self.slices[at]
        rows = self.rows(n)
        i = bisect.bisect_left(rows, row[:2])
        if i < len(rows) and rows[i][:2] == row[:2]:
            return False
        rows.insert(i, row)
        self.size += 1
        self.changed.add(n)
        if len(rows) > SLICE_ROWS:
            self._cut(at, rows)
        return True

    def _cut(self, at: int, rows: list) -> None:
        """Move the later half of a slice to one of its own; rows of one time stay together."""
        middle = rows[len(rows) // 2][0]
        i = bisect.bisect_left(rows, [middle])
        if i == 0:
            i = bisect.bisect_left(rows, [middle + 1])
        if i < len(rows):
            start = rows[i][0]
            self.slices.insert(at + 1, start)
            self.held[start] = rows[i:]
            self.changed.add(start)
            del rows[i:]

    def remove(self, row: list) -> None:
        """Take out the row with the first two values of ``row``."""
        at = self._from(row[0])
        if at == len(self.slices):
            return
        n = self.slices[at]
        rows = self.rows(n)
        i = bisect.bisect_left(rows, row[:2])
        if i < len(rows) and rows[i][:2] == row[:2]:
            del rows[i]
            self.size -= 1
            self.changed.add(n)
            if not rows:
                self.slices.remove(n)

    def last(self, ts_us: int) -> list | None:
        """The newest row at or before ``ts_us``."""
        for i in range(bisect.bisect_right(self.slices, ts_us) - 1, -1, -1):
            rows = self.rows(self.slices[i])
            k = bisect.bisect_left(rows, [ts_us + 1])
            if k:
                return rows[k - 1]
        return None

    def following(self, ts_us: int, seq: int) -> float:
        """The time of the first row after (``ts_us``, ``seq``), or infinity."""
        for i in range(self._from(ts_us), len(self.slices)):
            rows = self.rows(self.slices[i])
            k = bisect.bisect_left(rows, [ts_us, seq + 1])
            if k < len(rows):
                return rows[k][0]
        return math.inf

    def between(self, ts_us: int, until: float) -> Iterator[list]:
        """Rows from ``ts_us`` up to ``until``, which the caller may change."""
        for i in range(self._from(ts_us), len(self.slices)):
            n = self.slices[i]
            if n >= until:
                return
            rows = self.rows(n)
            found = rows[bisect.bisect_left(rows, [ts_us]):bisect.bisect_left(rows, [until])]
            if found:
                self.changed.add(n)
                yield from found

    def drop_before(self, ts_us: int, seq: int) -> None:
        at = self._from(ts_us)
        for old in self.slices[:at]:
            self.size -= len(self.held.pop(old, ()))
            self.changed.discard(old)
            if self.stored.containsKey((old,)):
                self.stored.removeKey((old,))
        del self.slices[:at]
        if not self.slices:
            return
        n = self.slices[0]
        rows = self.rows(n)
        gone = bisect.bisect_left(rows, [ts_us, seq])
        if gone:
            del rows[:gone]
            self.size -= gone
            self.changed.add(n)
            if not rows:
                self.slices.remove(n)

    def close(self) -> None:
        """End the call: write what changed."""
        for n in list(self.held):
            self._release(n)
        if self.slices != self.known:
            self.index.update((self.slices,))
