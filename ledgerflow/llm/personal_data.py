"""Find personal data by expanding anchors that an Aho-Corasick search finds."""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

#: Kinds in the order in which spans with one start are listed. The first four follow fixed forms.
KINDS = ("email", "ip", "card", "phone", "iban", "account", "login")
BASE_KINDS = KINDS[:4]

#: Words that announce an account or identity number.
CUES = ("account", "acct", "iban", "ssn", "social security", "passport", "tax id", "konto", "compte", "cuenta")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_PARTS = re.compile(r"[0-9]+(?:\.[0-9]+){3}")
_DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_SAID = re.compile(r"(?: ?(?i:number|no\.?|nr\.?|#))?(?: (?i:is|was|ist|est|es))? ?[:=]? ?#?")
_NUMBER = re.compile(r"[A-Z]{0,2}[0-9](?:[ -]?[0-9]){5,}(?![A-Za-z0-9])")
_GROUPS = re.compile(r"[A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_YEARS = re.compile(r"(?:19|20)[0-9]{2}(?:[ -](?:19|20)[0-9]{2})+|(?:19|20)[0-9]{2}-[01][0-9]-[0-3][0-9]")
_LOGIN = re.compile(r"://([^\s/@:]+:[^\s/@]+)@[A-Za-z0-9.-]+")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def valid_iban(text: str) -> bool:
    return bool(_IBAN.fullmatch(text)) and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def parse_account(text: str, at: int) -> tuple[str, int, int] | None:
    """(kind, start, end) of the account or identity number that a cue ending at ``at`` announces.

    An IBAN may be followed by more capitals and digits, so it ends at the
    last gap up to which its check digits are right. Other numbers have 6 to
    18 digits; years and dates are none.
    """
    start = _SAID.match(text, at).end()
    if groups := _GROUPS.match(text, start):
        ends = [start + gap.start() for gap in re.finditer(r"[ -]|$", groups[0])]
        for end in reversed(ends):
            if valid_iban(text[start:end].replace(" ", "").replace("-", "")):
                return "iban", start, end
    number = _NUMBER.match(text, start)
    if number and sum(map(str.isdigit, number[0])) <= 18 and not _YEARS.fullmatch(number[0]):
        return "account", start, number.end()
    return None


def build_anchors() -> ahocorasick.Automaton:
    """At-signs, plus signs, digits, schemes and the words that announce numbers, in lower case."""
    anchors = ahocorasick.Automaton()
    for mark in ("@", "+", "://", *"0123456789"):
        anchors.add_word(mark, mark[0] if not mark.isdigit() else "0")
    for cue in CUES:
        anchors.add_word(cue, cue)
    anchors.make_automaton()
    return anchors


def find_personal_data(text: str | None, anchors: ahocorasick.Automaton) -> list[tuple[str, int, int]]:
    """(kind, start, end) of all personal data, by start and then by kind.

    Positions count characters. Each anchor is expanded to the longest string
    of its form around it; a string that fails its check is passed over as a
    whole. Spans of one kind never overlap.
    """
    spans: list[tuple[str, int, int]] = []
    ends = dict.fromkeys(KINDS, 0)

    def add(kind: str, start: int, end: int) -> None:
        spans.append((kind, start, end))

    # Only the dotted capital I has a longer lower case, which would shift the positions.
    for last, anchor in anchors.iter(text.replace("\u0130", "i").lower()) if text else ():
        at = last
        if anchor == "0":
            if at >= ends["ip"]:
                run = _DOTTED.match(text, at)
                ends["ip"] = run.end()
                start = at
                while parts := _PARTS.match(text, start, run.end()):
                    if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts[0].split(".")):
                        add("ip", *parts.span())
                    start = parts.end() + 1
            if at >= ends["card"]:
                run = _DIGITS.match(text, at)
                ends["card"] = run.end()
                if run.end() - at >= 12:
                    digits = run[0].replace(" ", "").replace("-", "")
                    if 12 <= len(digits) <= 19 and luhn(digits):
                        add("card", *run.span())
        elif anchor == "@":
            domain = _DOMAIN.match(text, at + 1)
            if domain:
                start = at
                while start > ends["email"] and text[start - 1] in _LOCAL:
                    start -= 1
                if start < at:
                    add("email", start, domain.end())
                    ends["email"] = domain.end()
        elif anchor == "+":
            if phone := _PHONE.match(text, at):
                if 9 <= sum(c.isdigit() for c in phone[0]) <= 15:
                    add("phone", *phone.span())
        elif anchor == ":":
            if login := _LOGIN.match(text, at - 2):
                add("login", *login.span(1))
        elif at >= ends["account"]:
            # Short cues must begin a word ("Taliban" is none); long ones may end one, as in "Bankkonto".
            inside = len(anchor) <= 4 and text[max(at - len(anchor), 0):at - len(anchor) + 1].isalnum()
            if not inside and (number := parse_account(text, at + 1)):
                add(*number)
                ends["account"] = number[2]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


SPANS = ArrayType(StructType([StructField("kind", StringType()), StructField("start", LongType()),
                              StructField("end", LongType())]))


@F.pandas_udf(SPANS)
def personal_data(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Spans of personal data in each whole text; null and empty texts have none."""
    anchors = build_anchors()
    for batch in batches:
        yield pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find_personal_data(text, anchors)]
                         for text in batch], dtype=object)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: counts of the fixed forms, a digest of them, and all spans."""
    found = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", personal_data("text").alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(count, BASE_KINDS), F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("found")).alias("spans"))
