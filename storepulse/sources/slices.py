"""Cuts tables into slices of about equal size, for reading them from a database side by side.

A table is cut by one of its date or whole-number columns.  Two passes over
those columns suffice: the first estimates where fine cuts would lie, the
second counts the rows between them.  Every value near a cut is counted on
its own, so a value that many rows share stands apart from its neighbours.  The
counts, a few dozen per column, decide how the pieces are joined into slices and which
column gives the most even ones.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F
from pyspark.sql import types as T

from storepulse.functions.sqltext import ident, string_literal

#: Estimated cuts for each slice wanted.
CUTS_PER_SLICE = 8
EPOCH = dt.date(1970, 1, 1)


@dataclass(frozen=True)
class TableSlice:
    """Rows with ``lower <= column < upper``; None is open, and the first slice takes NULLs."""

    column: str
    lower: dt.date | int | None
    upper: dt.date | int | None
    rows: int

    def predicate(self) -> str:
        """The slice as a SQL condition."""
        def literal(x: dt.date | int) -> str:
            return f"DATE '{x.isoformat()}'" if isinstance(x, dt.date) else str(x)

        above = None if self.lower is None else f"{self.column} >= {literal(self.lower)}"
        below = None if self.upper is None else f"{self.column} < {literal(self.upper)}"
        if above is None:
            return "1 = 1" if below is None else f"({below} OR {self.column} IS NULL)"
        return above if below is None else f"{above} AND {below}"


def _place(value: str, cuts: Sequence[int], before: int = 0) -> str:
    """SQL for the number of cuts at or below a value, found by halving."""
    if not cuts:
        return str(before)
    half = len(cuts) // 2
    return (f"CASE WHEN {value} < {cuts[half]} THEN {_place(value, cuts[:half], before)} "
            f"ELSE {_place(value, cuts[half + 1:], before + half + 1)} END")


def _joined(counts: Sequence[int], most: int) -> list[int]:
    """Where slices start when pieces are joined as long as they hold at most ``most`` rows."""
    starts, held = [0], 0
    for piece, rows in enumerate(counts):
        if held and held + rows > most:
            starts.append(piece)
            held = 0
        held += rows
    return starts


def _most_even(counts: Sequence[int], slices: int) -> list[int]:
    """The starts of at most ``slices`` slices whose largest is as small as can be."""
    low, high = max(max(counts), -(-sum(counts) // slices)), sum(counts)
    while low < high:
        middle = (low + high) // 2
        if len(_joined(counts, middle)) <= slices:
            high = middle
        else:
            low = middle + 1
    return _joined(counts, low)


def balanced_slices(table: DataFrame, slices: int = 8) -> list[TableSlice]:
    """At most ``slices`` slices that hold every row of ``table`` once.

    None holds more than twice the even share unless a single value does in
    every column the table can be cut by.  An empty table has no slices.
    """
    whole = (T.DateType, T.LongType, T.IntegerType, T.ShortType)
    columns = {f.name: f.dataType for f in table.schema.fields if isinstance(f.dataType, whole)}
    numbers = table.select(*[(F.unix_date(c) if isinstance(kind, T.DateType) else F.col(c).cast("long")).alias(c)
                             for c, kind in columns.items()])
    steps = CUTS_PER_SLICE * slices
    found = numbers.agg(*[F.percentile_approx(c, [i / steps for i in range(steps + 1)], max(10_000, 10 * steps)).alias(c)
                          for c in columns]).first()
    # A cut on both sides of each estimate sets its value apart.
    cuts = {c: sorted({x + i for x in found[c] or () for i in (0, 1)}) for c in columns}
    places = ", ".join(f"struct({string_literal(c)} AS name, CASE WHEN {ident(c)} IS NULL THEN 0 ELSE "
                       f"{_place(ident(c), cuts[c])} END AS place)" for c in columns)
    counted = numbers.select(F.expr(f"inline(array({places}))")).groupBy("name", "place").count().collect()
    if not counted:
        return []
    best: list[TableSlice] = []
    for c, kind in columns.items():
        pieces = [0] * (len(cuts[c]) + 1)
        for name, place, rows in counted:
            if name == c:
                pieces[place] = rows
        starts = [*_most_even(pieces, slices), len(pieces)]
        held = [(a, sum(pieces[a:b])) for a, b in zip(starts, starts[1:])]
        held = [(a, rows) for a, rows in held if rows]

        def bound(piece: int) -> dt.date | int:
            value = cuts[c][piece - 1]
            return EPOCH + dt.timedelta(days=value) if isinstance(kind, T.DateType) else value

        edges = [None, *[bound(a) for a, _ in held[1:]], None]
        made = [TableSlice(c, edges[i], edges[i + 1], rows) for i, (_, rows) in enumerate(held)]
        if not best or max(s.rows for s in made) < max(s.rows for s in best):
            best = made
    return best
