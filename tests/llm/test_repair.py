"""Conversation repair against trying all edits."""

import hashlib
import itertools
import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from tidemill.llm.conversation_repair import repair_conversations, repair_report, repair_roles

LEGAL = re.compile(r"(s?(ua)+)?")


def cheapest(turns):
    """Cost, initials of the edits and roles of the best repair, found by trying all with at most two insertions in a row."""
    options = []
    for role, fault in turns:
        more = 5 * (fault == "truncated")
        keep = [(more, "K", role), *((more + 1, "R", r) for r in "ua")] if fault in ("", "truncated") else []
        options.append([(2, "D", ""), *keep])
    inserted = [(5 * n, "I" * n, "".join(r)) for n in range(3) for r in itertools.product("ua", repeat=n)]
    best = None
    for edits in itertools.product(*(x for o in options for x in (inserted, o)), inserted):
        if LEGAL.fullmatch("".join(e[2] for e in edits)):
            found = sum(e[0] for e in edits), "".join(e[1] for e in edits), "".join(e[2] for e in edits)
            best = found if best is None else min(best, found)
    return best


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suat"), st.sampled_from(["", "", "blank", "duplicate", "truncated"])), max_size=3))
def test_repair_is_the_cheapest_of_all(turns):
    found = repair_roles([(r if r in "sua" else "", fault) for r, fault in turns])
    assert (sum(e[0] for e in found), "".join(e[1] for e in found)) == cheapest(turns)[:2]


# Conversations made up for the test, with the faults that they have.
TURNS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi!"),
    (2, 0, "user", "One?"), (2, 1, "user", "One?"), (2, 4, "assistant", "and so"), (2, 5, "assistant", " \t\n"), (2, None, "tool", "x."),
    (3, 0, "user", None), (4, None, None, None), (None, 7, "assistant", "Yes. \n"), (None, 9, "user", "Why?"),
]


def test_report_of_small_conversations(spark):
    table = spark.createDataFrame([(*t, 5) for t in TURNS], "conv_id long, turn long, role string, text string, cost int")
    found = {r.conv_id: r for r in repair_report(table).collect()}

    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert tuple(found[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK", digest("system:Be kind.\nuser:Hello?\nassistant:Hi!"))
    # A tool's turn and a repetition go; keeping the answer that breaks off costs as much as an empty one would.
    assert tuple(found[2])[1:6] == (2, 1, 1, 1, 3)
    assert (found[2].cost, found[2].audit) == cheapest([("t", ""), ("u", ""), ("u", "duplicate"), ("a", "truncated"), ("a", "blank")])[:2]
    assert tuple(found[3])[1:] == (0, 1, 0, 0, 0, 2, "D", digest(""))
    assert tuple(found[4])[1:] == (0, 1, 0, 0, 0, 2, "D", digest(""))
    assert tuple(found[None])[1:] == (1, 0, 0, 0, 0, 2, "RR", digest("user:Yes. \n\nassistant:Why?"))
    assert repair_report(table.limit(0)).collect() == []
    turns = repair_conversations(table.where("conv_id = 3 or conv_id = 1")).where("turn is null").collect()
    assert [r.repaired for r in turns] == [[], []]


def test_one_very_long_conversation(spark):
    # 50,000 turns made up for the test; every tenth answer is missing.
    turns = spark.range(50_000).where("id % 20 != 9").selectExpr(
        "1L as conv_id", "id as turn", "if(id % 2 = 0, 'user', 'assistant') as role", "concat('Turn ', id, '.') as text"
    )
    found = repair_report(turns.repartition(7)).first()
    assert (found.gaps, found.illegal, found.cost) == (2500, 2500, 5000)
    assert Counter(found.audit) == {"K": 45_000, "D": 2500}
