"""Repair of damaged conversations at the least cost.

A sound conversation has an optional system turn and then pairs of a user's and
an assistant's turn. Turns that are blank or repeat an earlier one must go. Any
turn may be kept, given another role or deleted, and empty turns may be inserted;
every edit has a cost. A conversation's audit is the string of its edits, one
letter each. The cheapest audit is taken, and of equally cheap ones the least.

The parser is a generalised LR parser. It follows all edits at once in a stack
that branches. Stacks with equal tops are merged, and only the cheapest way to
each is kept. That loses nothing, since in this grammar the top alone says what
may follow. Of two equally cheap ways, neither begins with the other (it would
lack an insertion), so later edits never change their order.

For the same reason, a stretch of turns is summed up by its best audit from each
top to each other top, and stretches can be joined in any grouping. Turns are
sorted by range, so a conversation that holds most of a table is dealt over many
tasks. Only the audits of its stretches come together, one byte for each turn.
"""

from __future__ import annotations

import hashlib
import itertools
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chainprice.sources.tables import work_path

START, SYSTEM, USER, PAIRS = range(4)
TOPS = (START, SYSTEM, USER, PAIRS)
#: The top of the stack after a role's initial. An assistant's turn ends a pair, which joins the pairs before it.
SHIFT = {
    START: {"s": SYSTEM, "u": USER},
    SYSTEM: {"u": USER},
    USER: {"a": PAIRS},
    PAIRS: {"u": USER},
}
#: Tops at which a conversation may end.
SOUND = (START, PAIRS)
#: Roles that an edit can give a turn, by initial.
ROLES = {"u": "user", "a": "assistant"}

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
SPACES = " \t\n\x0b\x0c\r"
#: Turns in a stretch; joining two stretches copies their audits.
STRETCH = 1024

FAULTS = ("blank", "duplicate", "truncated")
#: Neighbours that may follow each other, by initial.
LEGAL = ("su", "ua", "au")

Way = tuple[int, str]
Ways = dict[int, Way]


class Repaired(NamedTuple):
    """Conversations with their faults, cost and audit, and the edits that repair them."""

    conversations: DataFrame
    edits: DataFrame


def _insert(ways: Ways) -> Ways:
    """Also follow inserted turns. Two in a row lead to all tops that any number leads to."""
    for _ in range(2):
        for top, (cost, audit) in list(ways.items()):
            for initial in ROLES:
                after = SHIFT[top].get(initial)
                if after is not None:
                    _keep_best(ways, after, (cost + INSERT_COST, audit + INSERT))
    return ways


def _keep_best(ways: Ways, top: int, way: Way) -> None:
    if top not in ways or way < ways[top]:
        ways[top] = way


def follow(ways: Ways, initial: str, fault: str | None) -> Ways:
    """The best ways past one more turn."""
    after: Ways = {}
    extra = TRUNCATED_COST if fault == "truncated" else 0
    for top, (cost, audit) in _insert(ways).items():
        _keep_best(after, top, (cost + DELETE_COST, audit + DELETE))
        if fault in FAULTS[:2]:
            continue
        for role, then in SHIFT[top].items():
            if role == initial:
                _keep_best(after, then, (cost + extra, audit + KEEP))
            if role in ROLES:
                _keep_best(after, then, (cost + REROLE_COST + extra, audit + REROLE))
    return after


def _joined(one: dict[int, Ways], other: dict[int, Ways]) -> dict[int, Ways]:
    """The best ways through two stretches."""
    found: dict[int, Ways] = {}
    for top, ways in one.items():
        found[top] = {}
        for between, (cost, audit) in ways.items():
            for after, (more, rest) in other[between].items():
                _keep_best(found[top], after, (cost + more, audit + rest))
    return found


def best_audit(stretches: list[dict[int, Ways]]) -> Way:
    """The cost and audit of a conversation, given the ways through its stretches."""
    while len(stretches) > 1:
        pairs = [_joined(a, b) for a, b in zip(stretches[::2], stretches[1::2])]
        stretches = pairs + stretches[len(pairs) * 2 :]
    ways = _insert(dict(stretches[0][START]))
    return min(ways[top] for top in SOUND if top in ways)


def replay(initials: str, audit: str) -> Iterator[list[tuple[str, str | None]]]:
    """For each turn, its edits and the roles they give; insertions at the end belong to the last turn."""
    top, turn, edits = START, 0, []
    for edit in audit:
        role = None
        if edit in (INSERT, REROLE):
            role = next(r for r in SHIFT[top] if r in ROLES)
            top = SHIFT[top][role]
        elif edit == KEEP:
            top = SHIFT[top][initials[turn]]
        edits.append((edit, ROLES.get(role)))
        if edit != INSERT:
            turn += 1
            if turn < len(initials):
                yield edits
                edits = []
    if edits:
        yield edits


WAY = "struct<top: int, after: int, cost: bigint, audit: string>"
STRETCHES = (
    "conv {0}, first_row bigint, initials string, first_turn {1}, last_turn {1}, turns bigint,"
    f" blank bigint, duplicate bigint, truncated bigint, ways array<{WAY}>"
)
CONVERSATIONS = (
    "conv {0}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint,"
    " audit string, initials string, stretches array<struct<first_row: bigint, turns: int>>"
)
EDITS = "conv {0}, place bigint, row bigint, edit string, given string"


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 4096) -> Iterator[pa.RecordBatch]:
    while held := list(itertools.islice(rows, size)):
        yield pa.record_batch([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)


def _map_rows(df: DataFrame, change: Callable[[Iterator[tuple]], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply a function to the rows of each partition, in their order and a few at a time."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def change_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        yield from _batches(change(rows), arrow)

    return df.mapInArrow(change_all, schema)


class Stretch:
    """Consecutive turns of one conversation, and the best ways through them."""

    def __init__(self, conv: object, row: int, tops: tuple[int, ...]) -> None:
        self.conv, self.first_row = conv, row
        self.initials: list[str] = []
        self.turns: list[int] = []
        self.faults: Counter[str | None] = Counter()
        self.ways: dict[int, Ways] = {top: {top: (0, "")} for top in tops}

    def add(self, turn: int | None, initial: str, fault: str | None) -> None:
        self.initials.append(initial)
        self.faults[fault] += 1
        if turn is not None and turn not in self.turns[-1:]:
            self.turns.append(turn)
        self.ways = {top: follow(ways, initial, fault) for top, ways in self.ways.items()}

    def row(self) -> tuple:
        flat = [(top, after, *way) for top, ways in self.ways.items() for after, way in ways.items()]
        ways = [dict(zip(("top", "after", "cost", "audit"), x)) for x in flat]
        ends = (self.turns[0], self.turns[-1]) if self.turns else (None, None)
        faults = [self.faults[fault] for fault in FAULTS]
        return (self.conv, self.first_row, "".join(self.initials), *ends, len(self.turns), *faults, ways)


def _stretches(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Sum up sorted turns: conversation, row, turn, initial and fault."""
    current, first = None, True
    for conv, row, turn, initial, fault in rows:
        same = current is not None and conv == current.conv
        if not same or row != current.first_row + len(current.initials) or len(current.initials) == STRETCH:
            if current is not None:
                yield current.row()
                first = first and same
            # A task's first conversation may have begun in another task.
            current = Stretch(conv, row, TOPS if same or first else (START,))
        current.add(turn, initial, fault)
    if current is not None:
        yield current.row()


def _choose(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Sum up each conversation from its stretches, which are in order."""
    for conv, stretches in rows:
        initials = "".join(x["initials"] for x in stretches)
        dated = [x for x in stretches if x["turns"]]
        gaps = 0
        if dated:
            shared = sum(a["last_turn"] == b["first_turn"] for a, b in itertools.pairwise(dated))
            gaps = dated[-1]["last_turn"] - dated[0]["first_turn"] + 1 - sum(x["turns"] for x in dated) + shared
        ways: list[dict[int, Ways]] = []
        for stretch in stretches:
            ways.append({})
            for way in stretch["ways"]:
                ways[-1].setdefault(way["top"], {})[way["after"]] = (way["cost"], way["audit"])
        cost, audit = best_audit(ways)
        illegal = sum(a + b not in LEGAL for a, b in itertools.pairwise(initials))
        faults = [sum(x[fault] for x in stretches) for fault in FAULTS]
        places = [{"first_row": x["first_row"], "turns": len(x["initials"])} for x in stretches]
        yield conv, gaps, *faults, illegal, cost, audit, initials, places


def _spell_out(rows: Iterator[tuple]) -> Iterator[tuple]:
    """The edits of each conversation, with the row that each belongs to and the role that it gives."""
    for conv, initials, audit, stretches in rows:
        numbers = (x["first_row"] + i for x in stretches for i in range(x["turns"]))
        place = 0
        for row, edits in zip(numbers, replay(initials, audit)):
            for edit, given in edits:
                yield conv, place, row, edit, given
                place += 1


def repair_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> Repaired:
    """Find the faults of every conversation and the cheapest edits that mend it.

    ``conversations`` has conv_id, gaps (turn numbers missing between the first and
    the last), blank, duplicate and truncated (turns by their first fault), illegal
    (neighbours whose roles may not follow each other), cost and audit.

    ``edits`` has conv_id, place, edit, turn, role and text, in the order of the
    audit. Without deletions it is the repaired conversation. Inserted turns have an
    empty text and no turn number.

    Turns are ordered by turn (null first), then role and text. A null role or text
    counts as empty. Rows that repeat are duplicates. Rows with a null conv_id form
    one conversation. Other columns are left out.
    """
    spark = turns.sparkSession
    key, number = (turns.schema[c].dataType.simpleString() for c in (conv_id, turn))

    # Stored in order, so that a turn's number also says where it belongs.
    path = work_path(spark, "turns")
    blank = F.lit("")
    rows = turns.select(
        F.col(conv_id).alias("conv"),
        F.col(turn).alias("turn"),
        F.coalesce(role, blank).alias("role"),
        F.coalesce(text, blank).alias("text"),
    )
    order = ["conv", "turn", "role", "text"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered = ordered.withColumn("row", F.monotonically_increasing_id()).withColumn("said", F.md5("text"))
    # The last character that can be seen.
    ordered = ordered.withColumn("last", F.right(F.rtrim("text", F.lit(SPACES)), F.lit(1)))
    ordered.write.parquet(path)
    stored = spark.read.schema(ordered.schema).parquet(path)

    firsts = stored.groupBy("conv", "role", "said").agg(F.min("row").alias("row")).select("row", F.lit(True).alias("new"))
    fault = (
        F.when(F.col("last") == "", FAULTS[0])
        .when(F.col("new").isNull(), FAULTS[1])
        .when(~F.col("last").isin(".", "!", "?"), FAULTS[2])
    )
    # A role without an initial is told from its neighbours' by a character that no role needs.
    initial = F.when(F.col("role") == "", "\0").otherwise(F.left("role", F.lit(1)))
    marked = stored.join(firsts, "row", "left").select("conv", "row", "turn", initial.alias("initial"), fault.alias("fault"))
    marked = marked.repartitionByRange("row").sortWithinPartitions("row")
    stretches = _map_rows(marked, _stretches, STRETCHES.format(key, number))
    together = F.sort_array(F.collect_list(F.struct(*stretches.columns[1:])))
    grouped = stretches.groupBy("conv").agg(together.alias("stretches"))
    chosen = _map_rows(grouped, _choose, CONVERSATIONS.format(key)).checkpoint()

    spelt = _map_rows(chosen.select("conv", "initials", "audit", "stretches"), _spell_out, EDITS.format(key))
    inserted = F.col("edit") == INSERT
    edits = spelt.join(stored.select("row", "turn", "role", "text"), "row").select(
        F.col("conv").alias(conv_id),
        "place",
        "edit",
        F.when(~inserted, F.col("turn")).alias("turn"),
        F.coalesce("given", "role").alias("role"),
        F.when(inserted, blank).otherwise(F.col("text")).alias("text"),
    )
    return Repaired(chosen.drop("initials", "stretches").withColumnRenamed("conv", conv_id), edits)


def conversation_digests(edits: DataFrame, conv_id: str = "conv_id") -> DataFrame:
    """The SHA-256 of each repaired conversation (``role:text`` joined by newlines): conv_id and repaired_sha256.

    Conversations of which nothing is left have no row. Turns are read one after
    another, so a long conversation isn't held in memory.
    """
    key = edits.schema[conv_id].dataType.simpleString()

    def digest(rows: Iterator[tuple]) -> Iterator[tuple]:
        for conv, turns in itertools.groupby(rows, lambda row: row[0]):
            found, between = hashlib.sha256(), ""
            for _, _, role, text in turns:
                found.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield conv, found.hexdigest()

    left = edits.where(F.col("edit") != DELETE).select(conv_id, "place", "role", "text")
    ordered = left.repartition(conv_id).sortWithinPartitions(conv_id, "place")
    return _map_rows(ordered, digest, f"`{conv_id}` {key}, repaired_sha256 string")
