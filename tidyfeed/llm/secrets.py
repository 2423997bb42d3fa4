"""Secret scan over an inverted index of trigrams.

Each rule is a regular expression. From the expression follows which three-letter strings a
match must contain, as a Boolean query of ANDs and ORs. The index lists, for every such trigram,
the texts that hold it; intersecting its postings leaves the texts worth scanning for a rule, and
the expression itself then decides. Rules without mandatory trigrams scan every text.

Null text scans as empty text and has no spans. Rows that share a key share their candidate
rules, which never changes what the expressions find. A null key is a key like any other.
Everything is built from native column functions.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.session import stage
from tidyfeed.tables import read_table


@dataclass(frozen=True)
class Rule:
    """One kind of secret: a match counts if ``group`` of it has at least ``least`` characters."""

    kind: str
    pattern: str
    least: int = 1
    group: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        least=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=16),
    Rule("hex", r"[0-9a-f]+", least=32),
)
EXTRA_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    Rule("chat_token", r"xox[abprs]-[0-9A-Za-z-]{10,}"),
    Rule("map_key", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("repository_token", r"github_pat_[0-9A-Za-z_]{22,}"),
)
RULES = BASE_RULES + EXTRA_RULES
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def trigram_query(pattern: str) -> list | str | None:
    """What every match contains: a trigram, ``["and"|"or", parts...]``, or None if nothing is mandatory."""

    def both(parts: list) -> list | str | None:
        parts = [part for i, part in enumerate(parts) if part and part not in parts[:i]]
        return parts[0] if len(parts) == 1 else ["and", *parts] if parts else None

    def sequence(items) -> list | str | None:
        parts, run = [], ""
        for kind, value in [*items, (None, None)]:
            if kind is op.LITERAL:
                run += chr(value).lower()
                continue
            parts += [run[i : i + 3] for i in range(len(run) - 2)]
            run = ""
            if kind is op.SUBPATTERN:
                parts.append(sequence(value[3]))
            elif kind is op.BRANCH:
                branches = [sequence(branch) for branch in value[1]]
                parts.append(["or", *branches] if all(branches) else None)
            elif kind in (op.MAX_REPEAT, op.MIN_REPEAT) and value[0]:
                parts.append(sequence(value[2]))
        return both(parts)

    return sequence(parser.parse(pattern))


def trigrams_of(query: list | str | None) -> set[str]:
    """All trigrams a query names."""
    if isinstance(query, str):
        return {query}
    return set().union(*map(trigrams_of, query[1:])) if query else set()


def build_index(df: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """Postings: one row ``trigram, key`` for every listed trigram that a text holds in either case."""
    lowered = F.transform(F.array(F.lower(F.col(text))), lambda t: F.filter(F.array(*map(F.lit, trigrams)), lambda g: F.contains(t, g)))
    return df.select(F.col(key).alias("key"), F.explode(lowered[0]).alias("trigram"))


def candidates(index: DataFrame, queries: dict[str, list | str]) -> DataFrame:
    """``key, rules``: per text, the rules whose trigram query its postings satisfy."""

    def holds(query: list | str) -> Column:
        if isinstance(query, str):
            return F.array_contains("held", query)
        out = holds(query[1])
        for part in query[2:]:
            out = out & holds(part) if query[0] == "and" else out | holds(part)
        return out

    rules = F.array_compact(F.array(*(F.when(holds(query), F.lit(kind)) for kind, query in queries.items())))
    held = index.groupBy("key").agg(F.collect_set("trigram").alias("held"))
    return held.select("key", rules.alias("rules")).filter(F.size("rules") > 0)


def in_blocks(items: Column) -> Column:
    """An array cut into about as many blocks as each has items.

    Appending copies the array so far. With lists per block, a text of many secrets takes little longer for each of them.
    """

    def cut(whole: Column) -> Column:
        width = F.greatest(F.ceil(F.sqrt(F.size(whole))).cast("int"), F.lit(1))
        return F.transform(F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), width), lambda start: F.slice(whole, start, width))

    return F.transform(F.array(items), cut)[0]


def spans_of(text: Column, rule: Rule, order: int) -> Column:
    """Array of ``start, kind order, end, kind`` of a rule's matches, in code points, end exclusive."""
    pattern = F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    judged = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else found
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("before"), found.alias("hit"), judged.alias("judged"))
    sizes = F.transform(pieces, lambda piece: F.struct(*(F.length(piece[name]).alias(name) for name in ("before", "hit", "judged"))))
    empty = F.array().cast(SPANS)

    def step(state: Column, piece: Column) -> Column:
        start = state["at"] + piece["before"]
        end = start + F.coalesce(piece["hit"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        good = F.coalesce(piece["judged"] >= rule.least, F.lit(False))
        return F.struct(end.alias("at"), F.when(good, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    def block_step(state: Column, block: Column) -> Column:
        join = lambda last: F.struct(last["at"].alias("at"), F.array_append(state["blocks"], last["spans"]).alias("blocks"))
        return F.aggregate(block, F.struct(state["at"].alias("at"), empty.alias("spans")), step, join)

    begin = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("blocks"))
    spans = F.aggregate(in_blocks(sizes), begin, block_step, lambda state: F.flatten(state["blocks"]))
    # A single character class needs no look at its short runs: only texts with a long enough one are taken apart.
    long_run = re.fullmatch(r"(\[[^\]]+\])\+", rule.pattern)
    likely = F.regexp_like(text, F.lit(f"{long_run[1]}{{{rule.least}}}" if long_run else rule.pattern))
    return F.when(likely, spans).otherwise(empty)


def find_secrets(df: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES, into: str = "secrets") -> DataFrame:
    """Add ``into``: array of ``start, rank, end, kind``, ordered by start and then by rule."""
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    grams = sorted(set().union(*map(trigrams_of, indexed.values())))
    listed = stage(build_index(df, key, text, grams), "trigram-index") if grams else None
    content = F.coalesce(F.col(text), F.lit(""))
    if listed is not None:
        likely = stage(candidates(listed, indexed), "secret-candidates").withColumnRenamed("key", "_key")
        df = df.join(likely.withColumnRenamed("rules", "_rules"), F.col(key).eqNullSafe(F.col("_key")), "left").drop("_key")
    spans = []
    for order, rule in enumerate(rules):
        found = spans_of(content, rule, order)
        spans.append(F.when(F.array_contains("_rules", rule.kind), found) if rule.kind in indexed else found)
    none = F.array().cast(SPANS)
    out = df.withColumn(into, F.sort_array(F.concat(*(F.coalesce(found, none) for found in spans))))
    return out.drop("_rules")


def redact(df: DataFrame, text: str = "text", spans: str = "secrets", mark: str = "[secret]") -> DataFrame:
    """Replace the given spans of a text by ``mark``; overlapping spans give one mark."""
    content = F.col(text)
    no_parts = F.array().cast("array<string>").alias("parts")

    def step(state: Column, span: Column) -> Column:
        apart = span["start"] >= state["at"]
        kept = F.substring(state["stretch"], state["at"] - state["from"] + 1, span["start"] - state["at"])
        return F.struct(
            F.greatest(state["at"], span["end"]).alias("at"),
            F.when(apart, F.concat(state["parts"], F.array(kept, F.lit(mark)))).otherwise(state["parts"]).alias("parts"),
            state["from"].alias("from"),
            state["stretch"].alias("stretch"),
        )

    def block_step(state: Column, block: Column) -> Column:
        # Places are counted from the start of a string, so each block looks only at its own stretch of the text.
        last = F.array_max(F.transform(block, lambda span: span["start"]))
        stretch = F.substring(content, state["at"] + 1, F.greatest(last - state["at"], F.lit(0)))
        begin = F.struct(state["at"].alias("at"), no_parts, state["at"].alias("from"), stretch.alias("stretch"))
        join = lambda end: F.struct(end["at"].alias("at"), F.array_append(state["parts"], F.array_join(end["parts"], "")).alias("parts"))
        return F.aggregate(block, begin, step, join)

    rest = lambda state: F.concat(F.array_join(state["parts"], ""), F.substring(content, state["at"] + 1, F.length(content)))
    masked = F.aggregate(in_blocks(F.col(spans)), F.struct(F.lit(0).alias("at"), no_parts), block_step, rest)
    # A generator keeps Spark from moving these nested lambdas into a later Python function, where it can't evaluate them.
    return df.withColumn(text, F.explode_outer(F.array(F.when(F.size(spans) > 0, masked).otherwise(content))))


def document_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts and a digest of the base kinds, and all spans as text."""
    found = find_secrets(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    write = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(write(F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))), 256).alias("base_sha256"),
        write(F.col("secrets")).alias("spans"),
    )
