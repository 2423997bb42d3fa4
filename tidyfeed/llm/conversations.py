"""Repairs the turn structure of conversations at the least cost.

A sound conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn. The
turns that are there are kept, deleted or given another role, and missing ones are inserted, each at a price. The
cheapest repair is a weighted CYK parse. Nonterminals are pairs of places in the conversation's grammar ("after a user
turn" to "after an assistant turn"), and each binary rule joins two of them that meet at a place. A cell of the chart
holds, for a span of turns and a nonterminal, the least (cost, edits); insertions are closed in when a cell is filled.
As the rules let every span be split between any two of its turns, one split a span is enough, so spans of one turn are
joined to spans of two, four and so on.

Long conversations are parsed in blocks of turns, on many executors, and only the blocks' cells meet. What is held
for a whole conversation at once is a few letters a turn, as in the result's own ``audit``.

Turns are taken by ``turn`` (nulls first), then by role and text. Null roles and texts count as empty ones. Tables may be
empty, and columns other than ``conv_id, turn, role, text`` are left out, whatever their names.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidyfeed.session import stage

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
WHITE_SPACE = " \t\n\x0b\x0c\r"
BLOCK_BITS = 10

# Places in a conversation: its start, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# Where a turn of each role leads from each place that allows it.
MOVES = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
ENDS = (START, ASSISTANT)

Cells = dict[tuple[int, int], tuple[int, str]]


def _least(found: Iterable[tuple[tuple[int, int], tuple[int, str]]]) -> Cells:
    cells: Cells = {}
    for places, value in found:
        if places not in cells or value < cells[places]:
            cells[places] = value
    return cells


def join_spans(left: Cells, right: Cells) -> Cells:
    """The cells of two neighbouring spans as one."""
    return _least(
        ((start, end), (cost + more, edits + others))
        for (start, middle), (cost, edits) in left.items()
        for end in range(4)
        if (middle, end) in right
        for more, others in [right[middle, end]]
    )


def _moves(roles: str, cost: int, edit: str) -> list:
    return [(move, (cost, edit)) for role in roles for move in MOVES.get(role, {}).items()]


# Cells of a span without turns: up to two insertions lead anywhere that insertions can lead.
_ONE_INSERTED = _least([((place, place), (0, "")) for place in range(4)] + _moves("ua", INSERT, "I"))
INSERTED = join_spans(_ONE_INSERTED, _ONE_INSERTED)


def turn_cells(role: str, fault: str) -> Cells:
    """The cells of one turn, by its role's initial and its fault (``b``, ``d``, ``t`` or ``-``)."""
    found = [((place, place), (DELETE, "D")) for place in range(4)]
    if fault not in "bd":
        price = TRUNCATED if fault == "t" else 0
        found += _moves(role, price, "K") + _moves("ua", REROLE + price, "R")
    return join_spans(join_spans(INSERTED, _least(found)), INSERTED)


TURNS = {role + fault: turn_cells(role, fault) for role in "sua?" for fault in "bdt-"}


def parse(spans: list[Cells]) -> Cells:
    """The cells of neighbouring spans as a whole, built bottom-up by span length."""
    while len(spans) > 1:
        pairs = zip(spans[::2], spans[1::2])
        spans = [join_spans(*pair) for pair in pairs] + spans[len(spans) & ~1 :]
    return spans[0]


def cheapest(cells: Cells) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a whole conversation."""
    return min(cells[START, end] for end in ENDS if (START, end) in cells)


def role_steps(edits: str, roles: str) -> list[tuple[str, int]]:
    """Per turn, what becomes of it and the number of turns before.

    Steps are ``K`` (kept), ``D`` (deleted), ``U`` and ``A`` (now of the user, of the assistant), and ``u`` and ``a``
    for turns inserted before it, or after it at the end.
    """
    out, place, turn, inserted, first = [], START, 0, "", 0
    for edit in edits:
        if edit == "D":
            step = "D"
        else:
            role = roles[len(out)] if edit == "K" else "a" if place == USER else "u"
            place = MOVES[role][place]
            step = {"K": "K", "R": role.upper(), "I": role}[edit]
            turn += 1
        inserted += step
        if edit != "I":
            out.append((inserted, first))
            inserted, first = "", turn
    if inserted:
        out[-1] = (out[-1][0] + inserted, out[-1][1])
    return out


_CELLS = "array<struct<start: int, end: int, cost: bigint, edits: string>>"
_REPAIR = "struct<cost: bigint, audit: string, blocks: array<array<struct<steps: string, turn: int>>>>"


def _faults() -> tuple[Column, Column]:
    """The initial of a turn's role, and its fault as far as the turn alone shows it."""
    initial = F.substring("role", 1, 1)
    bare = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    fault = F.when(bare == "", "b").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "t").otherwise("-")
    return F.when(initial.isin("s", "u", "a"), initial).otherwise("?"), fault


def ordered_turns(turns: DataFrame) -> DataFrame:
    """The turns in order over all conversations, numbered by ``_at``; a long conversation spreads over many tasks."""
    text_of = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    rows = turns.select("conv_id", "turn", text_of("role"), text_of("text"))
    dealt = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 64))
    numbered = dealt.sortWithinPartitions("conv_id", "turn", "role", "text").withColumn("_at", F.monotonically_increasing_id())
    role, fault = _faults()
    same = F.unhex(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256))
    return stage(numbered.select("*", role.alias("_role"), fault.alias("_fault"), same.alias("_same")), "turns")


def _blocks(rows: DataFrame) -> DataFrame:
    """``conv_id, _block, _ats, _codes, cells`` per block of turns."""
    light = rows.select("conv_id", "_at", "_role", "_fault", "_same")
    repeated = light.groupBy("conv_id", "_same").agg(F.min("_at").alias("_first"), F.count("*").alias("_n")).filter("_n > 1").drop("_n")
    fault = F.when((F.col("_fault") != "b") & (F.col("_at") > F.col("_first")), "d").otherwise(F.col("_fault"))
    coded = light.join(repeated, ["conv_id", "_same"], "left").select("conv_id", "_at", F.concat("_role", fault).alias("_code"))
    block = F.shiftright("_at", BLOCK_BITS).alias("_block")
    grouped = coded.groupBy("conv_id", block).agg(F.array_sort(F.collect_list(F.struct("_at", "_code"))).alias("_t"))

    @F.arrow_udf(_CELLS)
    def block_cells(codes: pa.Array) -> pa.Array:
        rows = [parse([TURNS[code] for code in block]) for block in codes.to_pylist()]
        cells = [[dict(start=a, end=b, cost=cost, edits=edits) for (a, b), (cost, edits) in row.items()] for row in rows]
        return pa.array(cells, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())])))

    parts = grouped.select("conv_id", "_block", F.col("_t._at").alias("_ats"), F.col("_t._code").alias("_codes"))
    return parts.withColumn("cells", block_cells("_codes"))


def plan_repairs(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """From :func:`ordered_turns`: the report per conversation, and ``_at, steps, turn`` per turn."""
    blocks = stage(_blocks(rows), "turn-blocks")
    codes = F.array_join("_codes", "").alias("codes")
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("_block", codes, "cells"))).alias("_b"))

    @F.arrow_udf(_REPAIR)
    def repair(parts: pa.Array) -> pa.Array:
        out = []
        for blocks in parts.to_pylist():
            tables = [{(c["start"], c["end"]): (c["cost"], c["edits"]) for c in block["cells"]} for block in blocks]
            cost, edits = cheapest(parse(tables))
            steps = iter(role_steps(edits, "".join(block["codes"][::2] for block in blocks)))
            dealt = [[dict(zip(("steps", "turn"), next(steps))) for _ in range(len(block["codes"]) // 2)] for block in blocks]
            out.append(dict(cost=cost, audit=edits, blocks=dealt))
        step = pa.struct([("steps", pa.string()), ("turn", pa.int32())])
        return pa.array(out, pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("blocks", pa.list_(pa.list_(step)))]))

    found = stage(whole.select("conv_id", F.col("_b._block").alias("_blocks"), F.array_join("_b.codes", "").alias("_codes"), repair("_b").alias("_r")), "repairs")
    count = lambda pattern: F.regexp_count("_codes", F.lit(pattern)).cast("long")
    report = found.select(
        "conv_id", count("b").alias("blank"), count("d").alias("duplicate"), count("t").alias("truncated"),
        (F.length("_codes") / 2 - 1 - count("s(?=.u)|u(?=.a)|a(?=.u)")).cast("long").alias("illegal"), "_r.cost", "_r.audit",
    )
    turns = rows.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id")
    gaps = turns.agg(F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    dealt = found.select("conv_id", F.explode(F.arrays_zip(F.col("_blocks").alias("_block"), F.col("_r.blocks").alias("steps"))).alias("_e"))
    steps = dealt.select("conv_id", "_e.*").join(blocks.select("conv_id", "_block", "_ats"), ["conv_id", "_block"])
    steps = steps.select(F.explode(F.arrays_zip(F.col("_ats").alias("_at"), F.col("steps").alias("s"))).alias("_e")).select("_e._at", "_e.s.*")
    return report.join(gaps, "conv_id"), steps


def repaired_turns(rows: DataFrame, steps: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, edit``: the turns after repair, numbered from 0.

    ``edit`` is ``K`` for a turn that was kept, ``R`` for one with another role and ``I`` for an inserted one.
    """
    each = steps.select("_at", F.posexplode(F.split("steps", "")).alias("_k", "_step"), "turn").filter(~F.col("_step").isin("D", ""))
    each = each.select("_at", (F.col("turn") + F.col("_k")).alias("_turn"), "_step")
    step = F.col("_step")
    role = F.when(step == "K", F.col("role")).when(F.lower(step) == "u", "user").otherwise("assistant")
    edit = F.when(step.isin("U", "A"), "R").when(step == "K", "K").otherwise("I")
    text = F.when(edit == "I", "").otherwise(F.col("text"))
    return rows.join(each, "_at").select("conv_id", F.col("_turn").alias("turn"), role.alias("role"), text.alias("text"), edit.alias("edit"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The report per conversation and the repaired turns.

    The report holds ``gaps`` in the turn numbers, ``blank``, ``duplicate`` and ``truncated`` turns (the first fault of each
    turn counts), ``illegal`` neighbours, the repair's ``cost`` and its ``audit``: one letter an edit, K for keep, R for
    another role, D for delete, I for insert. Equal costs give the audit that sorts first.
    """
    rows = ordered_turns(turns)
    report, steps = plan_repairs(rows)
    return report, repaired_turns(rows, steps)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of each conversation's ``role:text`` lines; one batch of turns is held at a time."""
    lines = turns.select("conv_id", "turn", F.concat("role", F.lit(":"), "text").alias("line"))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if digest is None or conv_id != current:
                    if digest is not None:
                        done.append((current, digest.hexdigest()))
                    current, digest = conv_id, hashlib.sha256(line.encode())
                else:
                    digest.update(b"\n" + line.encode())
            yield pa.record_batch([pa.array([i for i, _ in done], batch["conv_id"].type), pa.array([d for _, d in done], pa.string())], ["conv_id", "sha256"])
        if digest is not None:
            yield pa.record_batch([pa.array([current], batch["conv_id"].type), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])

    dealt = lines.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return dealt.mapInArrow(digests, turns.select("conv_id", F.lit("").alias("sha256")).schema)
