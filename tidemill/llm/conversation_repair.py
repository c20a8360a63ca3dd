"""Repair the turn order of conversations at the least cost.

Roles follow a small grammar: an optional system turn, then pairs of a user's and an assistant's turn. The
repair is an LR parser that reads damaged input. At every turn it may keep it, delete it, give it another
role or insert turns before it, so several stacks are open at a time. Stacks share their lower parts, and
of those with equal tops, which have the same future, only the one with the least cost stays; of equal costs, the one whose
edits come first in the alphabet.

A turn can be blank, a repetition or cut short. Such faults are found with window functions, and the repair
itself reads only one row of a few bytes for each turn, so the texts of a long conversation never have to fit in memory.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ROLES = {"u": "user", "a": "assistant"}
# A conversation C is empty or holds pairs P, after a system turn or without one.
GRAMMAR = (("C", ""), ("C", "P"), ("C", "sP"), ("P", "ua"), ("P", "Pua"))
REROLE, DELETE, INSERT, KEEP_TRUNCATED = 1, 2, 5, 5
BLANK, REPEATED, TRUNCATED = "blank", "duplicate", "truncated"
WHITE_SPACE = " \t\n\x0b\x0c\r"

Item = tuple[int, int]


@functools.lru_cache(maxsize=None)
def closure(kernel: frozenset[Item]) -> frozenset[Item]:
    """A parser state: rules in progress, each with how much of it is read, and the rules they may begin."""
    items, new = set(kernel), set(kernel)
    while new:
        ahead = {GRAMMAR[r][1][at] for r, at in new if at < len(GRAMMAR[r][1])}
        new = {(r, 0) for r, (left, _) in enumerate(GRAMMAR) if left in ahead} - items
        items |= new
    return frozenset(items)


START = closure(frozenset((r, 0) for r, (left, _) in enumerate(GRAMMAR) if left == "C"))


@dataclass(frozen=True)
class Stack:
    """A parser state on top of another stack, which other tops may share."""

    top: frozenset[Item]
    below: Stack | None = None

    def push(self, symbol: str) -> Stack | None:
        """The stack after a symbol, or none where the grammar does not allow it."""
        kernel = frozenset((r, at + 1) for r, at in self.top if GRAMMAR[r][1][at : at + 1] == symbol)
        return Stack(closure(kernel), self) if kernel else None

    def accepts(self) -> bool:
        """Whether the conversation may end here."""
        return any(GRAMMAR[r][0] == "C" and at == len(GRAMMAR[r][1]) for r, at in self.top)


@functools.lru_cache(maxsize=None)
def shift(stack: Stack, role: str) -> Stack | None:
    """Read a turn and replace a finished pair by the pairs so far."""
    pushed = stack.push(role) if role in ("s", "u", "a") else None
    if pushed is None:
        return None
    for r, at in pushed.top:
        left, right = GRAMMAR[r]
        if left != "C" and at == len(right):
            for _ in right:
                pushed = pushed.below
            return pushed.push(left)
    return pushed


@functools.lru_cache(maxsize=None)
def insertions(stack: Stack) -> tuple[tuple[str, Stack], ...]:
    """The stacks after no, one or two inserted turns, with their roles; a third would repeat the first."""
    found = [("", stack)]
    for _ in range(2):
        roles, last = found[-1]
        found += [(roles + r, after) for r in ROLES if (after := shift(last, r))]
    return tuple(found)


@functools.lru_cache(maxsize=None)
def edits(stack: Stack, role: str, fault: str) -> tuple[tuple[int, str, str, str, Stack], ...]:
    """All ways to read one turn: cost, the initials of the edits, inserted roles, the turn's new role if any, and the stack after it."""
    found = []
    kept_cost = KEEP_TRUNCATED if fault == TRUNCATED else 0
    for inserted, before in insertions(stack):
        cost, initials = INSERT * len(inserted), "I" * len(inserted)
        found.append((cost + DELETE, initials + "D", inserted, "", before))
        if fault in (BLANK, REPEATED):
            continue
        if after := shift(before, role):
            found.append((cost + kept_cost, initials + "K", inserted, "", after))
        found += [
            (cost + kept_cost + REROLE, initials + "R", inserted, r, after) for r in ROLES if (after := shift(before, r))
        ]
    return tuple(found)


# Open stacks, each with what it costs more than the cheapest, in alphabetical order of their edits so far. All of these end with the
# same turn, so none is the beginning of another and later edits do not change their order.
Open = tuple[tuple[Stack, int], ...]


@functools.lru_cache(maxsize=1 << 16)
def advance(stacks: Open, role: str, fault: str) -> tuple[Open, tuple[tuple[int, tuple], ...]]:
    """Read one turn on all stacks: the stacks after it, and for each the place of the one it comes from and the edit."""
    best: dict[frozenset[Item], tuple[int, int, str, tuple]] = {}
    for place, (stack, cost) in enumerate(stacks):
        for edit in edits(stack, role, fault):
            found = (cost + edit[0], place, edit[1], edit)
            top = edit[4].top
            if top not in best or found[:3] < best[top][:3]:
                best[top] = found
    ordered = sorted(best.values(), key=lambda b: b[1:3])
    least = min(b[0] for b in ordered)
    return tuple((b[3][4], b[0] - least) for b in ordered), tuple((b[1], b[3]) for b in ordered)


def repair_roles(turns: Iterable[tuple[str, str]]) -> list[tuple]:
    """The cheapest edits of a conversation, given as (role initial, fault) for each turn.

    Returns for each turn what ``edits`` says of it. A last entry holds the turns inserted at the end.
    """
    stacks: Open = ((Stack(START), 0),)
    steps = []
    for role, fault in turns:
        stacks, step = advance(stacks, role, fault)
        steps.append(step)
    _, place, initials, roles, after = min((
        (cost + INSERT * len(roles), place, "I" * len(roles), roles, after)
        for place, (stack, cost) in enumerate(stacks) for roles, after in insertions(stack) if after.accepts()
    ), key=lambda end: end[:3])
    found = [(INSERT * len(roles), initials, roles, "", after)]
    for step in reversed(steps):
        place, edit = step[place]
        found.append(edit)
    found.reverse()
    return found


def find_faults(turns: DataFrame) -> DataFrame:
    """Number the turns of (conv_id, turn, role, text) and name the first fault of each.

    Adds ``n``, the place in the conversation from 1, ``fault``, ``initial`` of the role and ``out_of_order``, whether the role may
    not follow the one before. Turns go by ``turn``, null first, then by role and text. Null roles and texts count as empty. A turn
    is ``blank`` without anything but white space, a ``duplicate`` if an earlier turn has its role and text, and ``truncated``
    if it does not end with a full stop, question mark or exclamation mark.
    """
    rows = turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    conversation = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("n")
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    numbered = rows.withColumns({"n": F.row_number().over(conversation), "initial": F.substring("role", 1, 1)})
    pair = F.concat(F.lag("initial").over(Window.partitionBy("conv_id").orderBy("n")), "initial")
    return numbered.withColumns({
        "out_of_order": F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)),
        "fault": F.when(end == "", BLANK).when(F.row_number().over(same) > 1, REPEATED)
        .when(~F.right(end, F.lit(1)).isin(".", "?", "!"), TRUNCATED).otherwise(""),
    })


EDITS = "n int, cost long, edits string, inserted string, new_role string"


def choose_edits(faults: DataFrame) -> DataFrame:
    """The edits of each numbered turn: (conv_id, n, cost, edits, inserted, new_role).

    ``edits`` has the initials of insert, keep, rerole and delete, ``inserted`` those of the roles inserted before the turn and
    ``new_role`` that of its own new role. Each conversation has one row more than turns, for what is inserted at its end.
    """
    slim = faults.select("conv_id", "n", "initial", "fault").repartition("conv_id").sortWithinPartitions("conv_id", "n")
    schema = StructType([slim.schema["conv_id"], *StructType.fromDDL(EDITS).fields])
    types = [pa.int32(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired(conv_id: pa.Scalar, turns: bytearray) -> Iterator[pa.RecordBatch]:
            found = repair_roles(kinds[k] for k in turns)
            for start in range(0, len(found), 10_000):
                part = found[start : start + 10_000]
                columns = [range(start + 1, start + 1 + len(part)), *list(zip(*part, strict=True))[:4]]
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(conv_id, len(part)), *(pa.array(c, kind) for c, kind in zip(columns, types, strict=True))], names=schema.names
                )

        # One byte for each turn of the conversation at hand.
        kinds = [(role, fault) for role in ("", "s", "u", "a") for fault in ("", BLANK, REPEATED, TRUNCATED)]
        codes = {kind: code for code, kind in enumerate(kinds)}
        held, conv_id = bytearray(), None
        for batch in batches:
            ids, *columns = batch.columns
            for i, (n, role, fault) in enumerate(zip(*(c.to_pylist() for c in columns), strict=True)):
                if n == 1:
                    if held:
                        yield from repaired(conv_id, held)
                    held, conv_id = bytearray(), ids[i]
                held.append(codes[role if role in "sua" else "", fault])
        if held:
            yield from repaired(conv_id, held)

    return slim.mapInArrow(repair, schema)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn of (conv_id, turn, role, text) with its fault and its edits, and ``repaired``, what it becomes.

    ``repaired`` is an array of (role, text): inserted turns, which have no text, and the turn itself unless it is deleted. One more row
    for each conversation, with null in ``turn``, ``role``, ``text`` and ``fault``, holds turns inserted at the end. Rows without conv_id form one
    conversation; other columns are left out. An empty table gives an empty result.
    """
    faults = find_faults(turns)
    edited = choose_edits(faults).withColumnsRenamed({"conv_id": "id", "n": "place"})
    own = F.col("id").eqNullSafe(F.col("conv_id")) & (F.col("place") == F.col("n"))
    joined = edited.join(faults, own, "left").drop("conv_id", "n", "initial").withColumnsRenamed({"id": "conv_id", "place": "n"})

    def written(initial: Column) -> Column:
        return F.when(initial == "u", ROLES["u"]).otherwise(ROLES["a"])

    inserted = F.transform(
        F.filter(F.split("inserted", ""), lambda r: r != ""), lambda r: F.struct(written(r).alias("role"), F.lit("").alias("text"))
    )
    new_role = F.when(F.col("new_role") == "", F.col("role")).otherwise(written(F.col("new_role")))
    itself = F.array(F.struct(new_role.alias("role"), F.col("text").alias("text")))
    stays = F.col("edits").rlike("[KR]$")
    return joined.withColumn("repaired", F.when(stays, F.concat(inserted, itself)).otherwise(inserted)).drop("inserted", "new_role")


def repair_report(turns: DataFrame) -> DataFrame:
    """The faults of every conversation, what its repair costs, the initials of all edits and a digest of what comes out.

    ``gaps`` counts turn numbers that are missing between the first and the last, ``illegal`` the roles that may not follow the one
    before. A conversation that loses all turns has the digest of an empty text.
    """
    def in_order(values: str) -> Column:
        return F.transform(F.array_sort(F.collect_list(F.struct("n", values))), lambda t: t[values])

    def faults(name: str) -> Column:
        return F.count_if(F.col("fault") == name).alias(name)

    turn = F.col("turn").cast("long")
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repair_conversations(turns).withColumn("lines", lines).groupBy("conv_id").agg(
        F.coalesce(F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn), F.lit(0).cast("long")).alias("gaps"),
        faults(BLANK), faults(REPEATED), faults(TRUNCATED), F.count_if("out_of_order").alias("illegal"), F.sum("cost").alias("cost"),
        F.array_join(in_order("edits"), "").alias("audit"),
        F.sha2(F.array_join(F.flatten(in_order("lines")), "\n"), 256).alias("repaired_sha256"),
    )
