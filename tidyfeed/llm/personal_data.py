"""Finds personal data in texts: patterns propose spans, checksums confirm them, nearby words adjust their score.

Emails, IP addresses, card numbers (Luhn) and international phone numbers are always reported. Bank accounts (mod 97),
local phone numbers and social security numbers are reported where their score reaches ``LEAST_SCORE``, and never
over another span: their patterns alone are not telling enough.

Time grows with a text's length, however long its runs of digits or letters are. Null and empty texts hold nothing.
Spans of one kind never overlap; spans of different kinds may. The rows and other columns of a table stay as they are,
but a column with the name of the result is replaced.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidyfeed.tables import read_table

BASE_KINDS = ("email", "ip", "card", "phone")
ADDED_KINDS = ("iban", "local_phone", "ssn")
LEAST_SCORE = 0.5
CONTEXT_CHARACTERS = 60
CONTEXT_WEIGHT = 0.3

# How telling each kind's pattern and checksum are by themselves.
PRIORS = {"email": 0.9, "ip": 0.6, "card": 0.6, "phone": 0.6, "iban": 0.9, "local_phone": 0.3, "ssn": 0.3}
# Words that speak for a kind, in English, German, French and Spanish.
SUPPORTING = {
    "email": "email e-mail mail contact kontakt contacto",
    "ip": "ip address host server client adresse login",
    "card": "card visa mastercard amex credit debit karte kreditkarte carte tarjeta",
    "phone": "phone tel telephone call mobile fax telefon anruf handy appeler telefono móvil",
    "iban": "iban account bank konto compte banque cuenta banco",
    "local_phone": "phone tel telephone call mobile fax telefon anruf handy appeler telefono móvil",
    "ssn": "ssn social security taxpayer",
}
# Words that speak for a number of another sort.
OPPOSING = {
    "ip": "version release section chapter",
    "card": "isbn order tracking serial invoice bestellung commande pedido",
    "phone": "isbn order serial",
    "local_phone": "isbn order serial part invoice",
    "ssn": "isbn order serial part phone fax",
}
# Length of a bank account number by country.
IBAN_LENGTHS = dict(
    AD=24, AE=23, AL=28, AT=20, AZ=28, BA=20, BE=16, BG=22, BH=22, BR=29, BY=28, CH=21, CR=22, CY=28, CZ=24, DE=22, DK=18,
    DO=28, EE=20, EG=29, ES=24, FI=18, FO=18, FR=27, GB=22, GE=22, GI=23, GL=18, GR=27, GT=28, HR=21, HU=28, IE=22, IL=23,
    IQ=23, IS=26, IT=27, JO=30, KW=30, KZ=20, LB=28, LC=32, LI=21, LT=20, LU=20, LV=21, MC=27, MD=24, ME=22, MK=19, MR=27,
    MT=31, MU=30, NL=18, NO=15, PK=24, PL=28, PS=29, PT=25, QA=29, RO=24, RS=22, SA=24, SE=24, SI=19, SK=24, SM=27, TN=24,
    TR=26, UA=29, VA=22, VG=24, XK=20,
)

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}+")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?= ?[A-Z0-9])")
_LOCAL_PHONE = re.compile(r"(?<![0-9(+.-])\(?[0-9]{3}\)?[ .-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![0-9-])")
_SSN = re.compile(r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
_WORD = re.compile(r"[^\W\d_][\w-]*")

Span = tuple[int, int]


def passes_luhn(digits: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    doubled = (2 * int(digit) for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(value - 9 * (value > 9) for value in doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether the check digits of a bank account number without spaces are right."""
    return int("".join(str(int(letter, 36)) for letter in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[Span]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        # An @ is in no part of an address, so the next one starts a new search.
        at = text.find("@", max(end, at + 1))


def _addresses(text: str) -> Iterator[Span]:
    for match in _DOTTED.finditer(text):
        parts = match.group().split(".")
        if len(parts) == 4 and all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in parts):
            yield match.span()


def _cards(text: str) -> Iterator[Span]:
    for match in _DIGITS.finditer(text):
        digits = match.group().replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and passes_luhn(digits):
            yield match.span()


def _phones(text: str) -> Iterator[Span]:
    for match in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match.group())) <= 15:
            yield match.span()


def _accounts(text: str) -> Iterator[Span]:
    for match in _IBAN.finditer(text):
        start, length = match.start(), IBAN_LENGTHS.get(match.group()[:2])
        # Groups of a printed number are parted by single spaces.
        printed = length and re.compile(rf"(?:[A-Z0-9] ?){{{length - 1}}}[A-Z0-9](?![A-Za-z0-9])").match(text, start)
        if printed and passes_mod_97(printed.group().replace(" ", "")):
            yield printed.span()


PROPOSERS = {
    "email": _emails, "ip": _addresses, "card": _cards, "phone": _phones, "iban": _accounts,
    "local_phone": lambda text: (match.span() for match in _LOCAL_PHONE.finditer(text)),
    "ssn": lambda text: (match.span() for match in _SSN.finditer(text)),
}


def score(kind: str, text: str, start: int, end: int) -> float:
    """How likely a span is personal data of its kind, from 0 to 1, given the words around it."""
    around = text[max(0, start - CONTEXT_CHARACTERS) : start] + " " + text[end : end + CONTEXT_CHARACTERS]
    words = set(_WORD.findall(around.lower()))
    support = not words.isdisjoint(SUPPORTING[kind].split())
    doubt = not words.isdisjoint(OPPOSING.get(kind, "").split())
    return round(min(1.0, max(0.0, PRIORS[kind] + CONTEXT_WEIGHT * (support - doubt))), 2)


def spans_of(text: str) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` by kind as listed, then by start; ends are exclusive."""
    found = [(kind, *span, score(kind, text, *span)) for kind in BASE_KINDS for span in PROPOSERS[kind](text)]
    for kind in ADDED_KINDS:
        taken = _covered((start, end) for _, start, end, _ in found)
        for start, end in PROPOSERS[kind](text):
            value = score(kind, text, start, end)
            # Covered stretches are disjoint, so only the last one that starts before the span's end can meet it.
            before = bisect_left(taken, (end,)) - 1
            if value >= LEAST_SCORE and (before < 0 or taken[before][1] <= start):
                found.append((kind, start, end, value))
    return found


def _covered(spans: Iterable[Span]) -> list[Span]:
    """The stretches that spans cover together, in order."""
    out: list[Span] = []
    for start, end in sorted(spans):
        if out and start < out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def find_personal_data(df: DataFrame, text: str = "text", into: str = "personal_data") -> DataFrame:
    """``df`` with an array of ``kind, start, end, score`` per row; places count characters from 0, ends are exclusive."""

    @F.arrow_udf("array<struct<kind: string, start: int, end: int, score: double>>")
    def spans(texts: pa.Array) -> pa.Array:
        names = ("kind", "start", "end", "score")
        return pa.array([[dict(zip(names, span)) for span in spans_of(text.as_py() or "")] for text in texts], _SPANS)

    return df.withColumn(into, spans(F.col(text)))


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, parted by commas."""
    each = lambda span: F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))
    return F.array_join(F.transform(spans, each), ",")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, a digest of their spans, and all spans."""
    docs = find_personal_data(read_table(spark, sf_dir, "documents").select("doc_id", "text"), into="found").select("doc_id", "found")
    count = lambda kind: F.size(F.filter("found", lambda span: span["kind"] == kind)).cast("long")
    counts = [count(kind).alias(f"n_{kind}") for kind in BASE_KINDS]
    base = F.filter("found", lambda span: span["kind"].isin(*BASE_KINDS))
    return docs.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))
