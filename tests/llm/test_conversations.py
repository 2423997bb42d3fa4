"""Conversation repair against an exhaustive search over edits. All turns are made up for the test."""

import hashlib
import random
from itertools import product

import pytest

from tidyfeed.llm.conversations import BLOCK_BITS, MOVES, conversation_digests, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, audit string"
MORE = {"K": 0, "R": 3, "D": 4, "I": 3}


def sound(roles):
    rest = roles[1:] if roles[:1] == "s" else roles
    return roles == "" or (len(rest) > 0 and rest == "ua" * (len(rest) // 2))


def ordered(rows):
    key = lambda row: (row[0] is not None, row[0] or 0, (row[1] or "").encode(), (row[2] or "").encode())
    return [(turn, role or "", text or "") for turn, role, text in sorted(rows, key=key)]


def faults(rows):
    out, seen = "", set()
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\x0b\x0c\r")
        out += "b" if not bare else "d" if (role, text) in seen else "-" if bare[-1] in ".!?" else "t"
        seen.add((role, text))
    return out


def cheapest(rows, found):
    """Every way to keep, delete and re-role the turns, with up to two insertions before, between and after them."""
    best = (10**6, "", [])
    for edits in product(*[["D"] if fault in "bd" else ["D", "K", "u", "a"] for fault in found]):
        for inserted in product(["", "u", "a", "ua", "au"], repeat=len(rows) + 1):
            audit, cost, out = "", 0, []
            for i, more in enumerate(inserted):
                audit += "I" * len(more)
                out += [({"u": "user", "a": "assistant"}[role], "") for role in more]
                if i < len(rows):
                    edit = edits[i]
                    letter = edit if edit in "DK" else "R"
                    audit += letter
                    cost += 3 * (found[i] == "t" and edit != "D")
                    if edit != "D":
                        out.append((rows[i][1] if edit == "K" else {"u": "user", "a": "assistant"}[edit], rows[i][2]))
            cost += sum(MORE[letter] for letter in audit)
            if (cost, audit) < best[:2] and sound("".join(role[:1] or "?" for role, _ in out)):
                best = (cost, audit, out)
    return best


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", None], ["Yes.", "No!", "cut off", "", None, "é?\n", " \t"]
    some = {i: [(rng.choice([0, 1, 2, 3, None]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randrange(1, 4))] for i in range(150)}
    some[150] = [(0, "system", "Be kind."), (1, "user", "Hi."), (2, "assistant", "Hello.")]
    return some


def test_repairs_are_the_cheapest_ones(spark, conversations):
    rows = [(conv_id, *row, "other column") for conv_id, turns in conversations.items() for row in turns]
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    digests = {row.conv_id: row.sha256 for row in conversation_digests(repaired).collect()}
    got = {row.conv_id: row for row in report.collect()}
    assert got.keys() == conversations.keys()
    for conv_id, turns in conversations.items():
        turns = ordered(turns)
        found = faults(turns)
        cost, audit, out = cheapest(turns, found)
        row = got[conv_id]
        assert (row.cost, row.audit) == (cost, audit), turns
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(found.count, "bdt"))
        pairs = [(a[1][:1] + b[1][:1]) for a, b in zip(turns, turns[1:])]
        assert row.illegal == sum(pair not in ("su", "ua", "au") for pair in pairs)
        numbers = {turn for turn, _, _ in turns if turn is not None}
        assert row.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)
        lines = "\n".join(f"{role}:{text}" for role, text in out)
        assert digests.get(conv_id) == (hashlib.sha256(lines.encode()).hexdigest() if out else None)


def test_a_conversation_of_many_blocks(spark):
    n = 5 << BLOCK_BITS
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.", None) for i in range(n) if i != n // 2]
    report, repaired = repair_conversations(spark.createDataFrame(rows, SCHEMA))
    row = report.first()
    assert (row.gaps, row.illegal, row.cost) == (1, 1, 3)
    assert row.audit == "K" * (n // 2) + "I" + "K" * (n // 2 - 1)
    turns = repaired.orderBy("turn").collect()
    assert [turn.turn for turn in turns] == list(range(n))
    assert (turns[n // 2].role, turns[n // 2].text, turns[n // 2].edit) == ("user", "", "I")


def test_no_turns(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0


def test_moves_cover_the_three_roles():
    assert set(MOVES) == set("sua")
