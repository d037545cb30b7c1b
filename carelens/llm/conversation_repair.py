"""Repairing the structure of conversations at the lowest cost of edits.

A sound conversation is an optional system turn and then user and assistant
turns in pairs, or nothing at all. The repair grammar generates such
conversations from damaged ones: each turn is kept, gets another role or is
deleted, and empty turns may be inserted anywhere. A symbol ``(p, q)`` stands
for the spans that lead from stage ``p`` of a conversation to stage ``q``. In
Chomsky normal form it splits into ``(p, r)`` and ``(r, q)``, or yields a turn.

The weighted CYK chart holds the cheapest edits of each symbol over a span; of
equally cheap ones the least in ASCII order. Cells are closed under
insertions. Because the symbols name the stage at both ends, every split of a
span gives the same minimum. One split for each span is therefore enough, and
the chart is filled for spans of 1, 2, 4 and more turns. Only one character for
each turn, its role and fault, meets the others of its conversation there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby, product
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

#: Stages of a conversation: before its first turn, after a system, a user and an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Where a turn leads, by the initial of its role.
NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
COMPLETE = (START, ASSISTANT)
ROLES = {"u": "user", "a": "assistant"}

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What a truncated turn costs that isn't deleted.
TRUNCATED_COST = 5

#: Spans that a task remembers with their cells; many conversations have the same.
REMEMBERED_SPANS = 200_000

Cells = dict[tuple[int, int], tuple[int, str]]


def _cheapest(found: Iterable[tuple[tuple[int, int], tuple[int, str]]]) -> Cells:
    cells: Cells = {}
    for symbol, cell in found:
        if symbol not in cells or cell < cells[symbol]:
            cells[symbol] = cell
    return cells


def join_spans(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans taken together."""
    return _cheapest(((p, q), (a[0] + b[0], a[1] + b[1])) for ((p, r), a), ((s, q), b) in product(left.items(), right.items()) if r == s)


def _insertions() -> Cells:
    """Cheapest ways from each stage to each other by insertions alone."""
    one = {(p, q): (COSTS[INSERT], INSERT) for (p, initial), q in NEXT.items() if initial in ROLES}
    none = {(p, p): (0, "") for p in range(4)}
    closed = _cheapest([*none.items(), *one.items()])
    for _ in range(4):
        closed = join_spans(closed, closed)
    return closed


INSERTIONS = _insertions()


def turn_cells(kind: str) -> Cells:
    """Cells of a single turn. ``kind`` is its role's initial; in upper case if truncated, ``-`` if it must go."""
    more = TRUNCATED_COST if kind.isupper() else 0
    found = [((p, p), (COSTS[DELETE], DELETE)) for p in range(4)]
    if kind != "-":
        found += [((p, q), (COSTS[KEEP] + more, KEEP)) for (p, initial), q in NEXT.items() if initial == kind.lower()]
        found += [((p, q), (COSTS[REROLE] + more, REROLE)) for (p, initial), q in NEXT.items() if initial in ROLES]
    return join_spans(join_spans(INSERTIONS, _cheapest(found)), INSERTIONS)


class RepairChart:
    """The cells of all spans met so far."""

    def __init__(self):
        self.cells: dict[str, Cells] = {"": INSERTIONS}

    def cheapest_edits(self, kinds: str) -> tuple[int, str]:
        """Cost and edits that make turns of these ``kinds`` a sound conversation."""
        if not kinds:
            return 0, ""
        if len(self.cells) > REMEMBERED_SPANS:
            self.cells = {"": INSERTIONS}
        spans = list(kinds)
        for span in set(spans).difference(self.cells):
            self.cells[span] = turn_cells(span)
        while len(spans) > 1:
            pairs = [(spans[i], "".join(spans[i + 1:i + 2])) for i in range(0, len(spans), 2)]
            for left, right in set(pairs):
                if left + right not in self.cells:
                    self.cells[left + right] = join_spans(self.cells[left], self.cells[right])
            spans = [left + right for left, right in pairs]
        cells = self.cells[kinds]
        return min(cells[START, stage] for stage in COMPLETE if (START, stage) in cells)


def apply_edits(edits: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """The edit, role and text of each repaired turn, from the roles and texts of damaged ones."""
    turns, stage = iter(turns), START
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES["a" if stage == USER else "u"]
        stage = NEXT[stage, role[:1]]
        yield edit, role, text


def _with_faults(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """conv, turn, mark and kind of each turn, without its text. mark orders turns of one number and is equal for equal ones."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"), _mark(role, text).alias("mark"), F.substring(role, 1, 1).alias("initial"),
                        F.regexp_extract(text, r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1).alias("last"))
    seen = F.row_number().over(Window.partitionBy("conv", "mark").orderBy("turn")) > 1
    fault = F.when(F.col("last") == "", "blank").when(seen, "duplicate").when(~F.col("last").isin(".", "!", "?"), "truncated")
    return rows.select("conv", "turn", "mark", "initial", fault.alias("fault"))


def _mark(role: Column, text: Column) -> Column:
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Each conversation and its rows, from batches in which they come one after the other."""
    return groupby((row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns))), key=itemgetter(0))


def _in_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Rows as batches of some ``size`` characters."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += 50 + sum(len(value) for value in row if isinstance(value, str))
        if chars > size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held, chars = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def find_repairs(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """What is wrong with each conversation, and the cheapest edits that mend it.

    Returns ``conv_col``, gaps (turn numbers missing between the first and the
    last), blank, duplicate and truncated (turns, by their first fault),
    illegal (neighbours whose roles can't follow each other), cost and audit,
    the initials of the edits Keep, Rerole, Delete and Insert in order.

    Turns without a number come first; those that share one are in an order
    that reruns repeat. Null roles and texts are empty. A role other than
    system, user or assistant can't be kept. Turns without a conversation form
    one of their own.
    """
    conv_type = turns.schema[conv_col].dataType
    rows = _with_faults(turns, conv_col, turn_col, role_col, text_col)
    # Only this column tells copies of one turn apart; the first of them is no duplicate.
    rows = rows.repartition("conv").sortWithinPartitions("conv", "turn", "mark", F.col("fault") == "duplicate")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chart = RepairChart()

        def report(conv, rows) -> tuple:
            first = last = None
            n_turns, faults, illegal, before, kinds = 0, {"blank": 0, "duplicate": 0, "truncated": 0}, 0, None, []
            for _, turn, _, initial, fault in rows:
                if turn is not None and turn != last:
                    first, last, n_turns = turn if first is None else first, turn, n_turns + 1
                if fault:
                    faults[fault] += 1
                illegal += before is not None and before + initial not in ("su", "ua", "au")
                before = initial
                known = initial if initial in ("s", "u", "a") else "x"
                kinds.append("-" if fault in ("blank", "duplicate") else known.upper() if fault else known)
            gaps = last - first + 1 - n_turns if n_turns else 0
            return conv, gaps, *faults.values(), illegal, *chart.cheapest_edits("".join(kinds))

        yield from _in_batches((report(conv, rows) for conv, rows in _conversations(batches)), schema)

    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    schema = pa.schema([("conv", to_arrow_type(conv_type)), *((c, pa.int64()) for c in counts), ("audit", pa.string())])
    found = rows.mapInArrow(run, f"conv {conv_type.simpleString()}, {', '.join(f'{c} long' for c in counts)}, audit string")
    return found.withColumnRenamed("conv", conv_col)


def repair_turns(turns: DataFrame, repairs: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The repaired turns: ``conv_col``, place (from 0), edit, role and text.

    ``repairs`` comes from :func:`find_repairs`. A conversation's turns lie one
    after the other in one partition, in order, and pass through its task
    without being held there. Conversations that need no turns have no row.
    """
    conv_type = turns.schema[conv_col].dataType
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(conv_col).alias("conv"), F.lit(1).alias("part"), F.col(turn_col).cast("long").alias("turn"), _mark(role, text).alias("mark"),
                        role.alias("role"), text.alias("text"))
    # The edits of a conversation come before its turns.
    edits = repairs.select(F.col(conv_col).alias("conv"), F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("mark"), F.lit("").alias("role"),
                           F.col("audit").alias("text"))
    together = edits.unionByName(rows).repartition("conv").sortWithinPartitions("conv", "part", "turn", "mark").select("conv", "role", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired() -> Iterator[tuple]:
            for conv, rows in _conversations(batches):
                edits = next(rows)[2]
                for place, turn in enumerate(apply_edits(edits, (row[1:] for row in rows))):
                    yield conv, place, *turn

        yield from _in_batches(repaired(), schema)

    schema = pa.schema([("conv", to_arrow_type(conv_type)), ("place", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    return together.mapInArrow(run, f"conv {conv_type.simpleString()}, place long, edit string, role string, text string").withColumnRenamed("conv", conv_col)


def digest_turns(repaired: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """``conv_col`` and repaired_sha256 of the ``role:text`` lines of each conversation in the result of :func:`repair_turns`."""
    conv_type = repaired.schema[conv_col].dataType

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests() -> Iterator[tuple]:
            for conv, rows in _conversations(batches):
                digest = hashlib.sha256()
                for i, (_, role, text) in enumerate(rows):
                    digest.update(f"{chr(10) if i else ''}{role}:{text}".encode())
                yield conv, digest.hexdigest()

        yield from _in_batches(digests(), schema)

    schema = pa.schema([("conv", to_arrow_type(conv_type)), ("repaired_sha256", pa.string())])
    return (repaired.select(F.col(conv_col).alias("conv"), "role", "text")
            .mapInArrow(run, f"conv {conv_type.simpleString()}, repaired_sha256 string").withColumnRenamed("conv", conv_col))
