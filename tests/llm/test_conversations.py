"""Conversation repair against a search through every possible repair.  All turns are
made up for the tests."""

import hashlib
import itertools
import random
import re

import pytest

from tallyspark.llm import conversations
from tallyspark.llm.conversations import EditSearch, repair_conversations, report_conversations

SCHEMA = "conv_id long, turn long, role string, text string, step string"
NO_ROWS = "conv_id long, turn long, role string, text string"


def cheapest(rows):
    """(cost, edits) over all repairs with at most two inserts in a row."""
    best = None
    gaps = itertools.product(("", "I", "II"), repeat=len(rows) + 1)
    for inserts, edits in itertools.product(list(gaps), itertools.product("DKR", repeat=len(rows))):
        script = inserts[0] + "".join(e + i for e, i in zip(edits, inserts[1:], strict=True))
        cost, said, at = 0, "", 0
        for letter in script:
            turn = "a" if said[-1:] == "u" else "u"
            if letter == "I":
                cost, said = cost + 3, said + turn
                continue
            initial, fault = rows[at]
            at += 1
            if letter == "D":
                cost += 4
                continue
            if fault in ("blank", "duplicate") or (letter == "R" and initial == turn):
                break
            cost += 3 * (letter == "R") + 3 * (fault == "truncated")
            said += initial if letter == "K" else turn
        else:
            if re.fullmatch("(s?(ua)+)?", said) and (best is None or (cost, script) < best):
                best = cost, script
    return best


def test_cheapest_edits_equal_an_exhaustive_search():
    draw = random.Random(5)
    for _ in range(60):
        rows = [
            (draw.choice("uuaas "), draw.choice([None, None, None, "truncated", "blank", "duplicate"]))
            for _ in range(draw.randint(1, 4))
        ]
        search = EditSearch()
        for row in rows:
            search.add(*row)
        assert search.finish().decode() == cheapest(rows)[1], rows


def test_ties_that_stay_open_are_decided_by_the_whole_path():
    """Only user turns: two repairs stay equally cheap to the very end."""
    best = {"": (0, ""), "u": (3, "I"), "a": (6, "II")}
    search = EditSearch()
    for _ in range(400):
        search.add("u", None)
        after = {}
        for state, (cost, edits) in best.items():
            for letter, now, price in conversations._edits_of(state, "u", None):
                for inserts in range(3):
                    path = cost + price + 3 * inserts, edits + letter + "I" * inserts
                    after[now] = min(after.get(now, path), path)
                    now = conversations.NEXT[now]
        best = after
    assert search.finish().decode() == min(best[""], best["a"])[1]


def test_final_edits_leave_the_tree():
    search = EditSearch()
    for _ in range(500):
        search.add("u", None)
        search.add("a", None)
    assert len(search.final) > 990


@pytest.fixture(scope="module")
def rows():
    long = "word " * 200_000 + "end."
    return [
        (1, 0, "system", "Be kind.", "clash"),
        (1, 1, "user", "Hi?", None),
        (1, 3, "assistant", "Hello.", None),
        (1, 4, "user", "Hi?", None),  # said before
        (1, 5, "user", " \t", None),  # blank
        (1, 6, "user", "Bye", None),  # cut off
        (2, None, "assistant", "No question.", None),
        (2, 0, None, "Who is this?", None),
        (3, 0, "user", None, None),
        (4, 0, "user", "é!", None),
        (4, 0, "user", "é!", None),
        (4, 1, "assistant", long, None),
        (None, 7, "user", "Lost.", None),
    ]


def test_report(spark, rows):
    got = {r.conv_id: r for r in report_conversations(spark.createDataFrame(rows, SCHEMA)).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (1, 1, 1, 1, 2)
    assert (one.audit, one.cost) == ("KKKDDD", 12)
    said = "system:Be kind.\nuser:Hi?\nassistant:Hello."
    assert one.repaired_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert (got[2].audit, got[2].cost, got[2].illegal) == ("RR", 6, 1)
    assert (got[3].audit, got[3].blank, got[3].gaps) == ("D", 1, 0)
    assert got[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert (got[4].audit, got[4].duplicate) == ("KDK", 1)
    assert (got[None].audit, got[None].cost) == ("KI", 3)


def test_repaired_messages(spark, rows):
    edits = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    last = sorted((e for e in edits if e.conv_id is None), key=lambda e: e.step)
    assert [(e.edit, e.role, e.text, e.turn) for e in last] == [
        ("keep", "user", "Lost.", 7),
        ("insert", "assistant", "", None),
    ]
    turned = [(e.old_role, e.role) for e in sorted(edits, key=lambda e: e.step) if e.conv_id == 2]
    assert turned == [("assistant", "user"), (None, "assistant")]


def test_no_rows(spark):
    assert report_conversations(spark.createDataFrame([], NO_ROWS)).collect() == []
