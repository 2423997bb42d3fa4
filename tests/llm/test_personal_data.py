"""Personal data against plain regular expressions. All addresses, numbers and accounts are made up for the test."""

import hashlib
import random
import re
import time

from tidyfeed.llm.personal_data import BASE_KINDS, document_personal_data, find_personal_data, passes_luhn, passes_mod_97, spans_of

PIECES = [
    "a@b.c", "@", ".", "_", "-", "+", "1", "23", "255", "256", "0007", "4111111111111111", "4111 1111-1111 1111", " ", "(", ")", "x@y",
    "com", "é", "+1 (017) 555-7713", "%", "12.3", "4", "٣", "\n",
]


def plain(text):
    """The base kinds as their patterns state them, leftmost first."""
    digits = lambda match: re.sub("[^0-9]", "", match.group())
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda match: all(int(part) <= 255 for part in match.group().split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda match: 13 <= len(digits(match)) <= 19 and luhn(digits(match))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda match: 9 <= len(digits(match)) <= 15),
    }
    return [(kind, *match.span()) for kind, (pattern, holds) in rules.items() for match in re.finditer(pattern, text) if holds(match)]


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value // 10 + value % 10
    return total % 10 == 0


def test_base_kinds_equal_their_patterns():
    rng = random.Random(1)
    for _ in range(20000):
        text = "".join(rng.choice(PIECES) for _ in range(rng.randrange(1, 14)))
        assert [span[:3] for span in spans_of(text) if span[0] in BASE_KINDS] == plain(text), text


def test_checksums():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod_97("GB82WEST12345698765432") and not passes_mod_97("GB83WEST12345698765432")


def test_added_kinds_need_a_checksum_or_the_right_words():
    kinds = lambda text: [span[0] for span in spans_of(text)]
    assert kinds("Konto GB82 WEST 1234 5698 7654 32 bitte") == ["iban"]
    assert kinds("Konto GB82 WEST 1234 5698 7654 33 bitte") == []
    assert kinds("call me: (212) 555-0142") == ["local_phone"]
    assert kinds("part (212) 555-0142") == []
    assert kinds("phone +1 (212) 555-0142") == ["phone"]
    assert kinds("her ssn is 123-45-6789") == ["ssn"]


def test_words_nearby_change_the_score():
    scores = [spans_of(text)[0][3] for text in ("visa 4111111111111111", "4111111111111111", "order 4111111111111111")]
    assert scores == sorted(scores, reverse=True) and len(set(scores)) == 3


def test_long_runs_take_time_in_proportion():
    started = time.time()
    for piece in ("a", "1", "a@", "+1(", "1 ", "GB82 ", "call 555-123-4567 "):
        spans_of(piece * (1_000_000 // len(piece)))
    assert time.time() - started < 30


def test_odd_rows_and_clashing_columns(spark):
    rows = [(1, None, "x"), (2, "", "y"), (3, "é a@b.example", None), (3, "é a@b.example", None)]
    found = find_personal_data(spark.createDataFrame(rows, "doc_id long, text string, personal_data string"))
    assert found.columns == ["doc_id", "text", "personal_data"]
    got = sorted((row.doc_id, [(span.kind, span.start, span.end) for span in row.personal_data]) for row in found.collect())
    assert got == [(1, []), (2, []), (3, [("email", 2, 13)]), (3, [("email", 2, 13)])]
    assert find_personal_data(spark.createDataFrame([], "text string")).count() == 0


def test_every_document_is_listed(spark, sf01):
    texts = {row.doc_id: row.text or "" for row in spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "text").collect()}
    rows = document_personal_data(spark, sf01).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        base = plain(texts[row.doc_id])
        kinds = [kind for kind, _, _ in base]
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(map(kinds.count, BASE_KINDS))
        listed = ",".join(f"{kind}:{start}:{end}" for kind, start, end in base)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and row.spans.startswith(listed)
