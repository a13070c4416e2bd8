"""Repair of chat transcripts: the cheapest edits that make user and assistant take turns."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.session import scratch_path

INSERT, REROLE, DELETE, TRUNCATED = 3, 3, 4, 3
#: Turns aligned at a time; longer transcripts are aligned part by part, from the last to the first.
PART = 512
_NEVER = 1 << 40
_BLANKS = " \t\n\x0b\f\r"

#: A turn's code is 4 * initial + fault. Initials: s, u, a, any other. Faults: none, truncated, blank, duplicate.
INITIALS = "sua"
FAULTS = ("truncated", "blank", "duplicate")


class _Target:
    """Wagner-Fischer table of some turns against all endings of ``...uaua`` (or ``...auau``) at once.

    ``cost(i, m)`` is the cheapest way to turn the turns from ``i`` on into the
    last ``m`` roles. Since the targets of all lengths end alike, they share
    one table. Of each row only the band is kept that alignments no dearer
    than ``limit`` can enter: turns beyond the ``m`` roles must be deleted,
    roles beyond the turns inserted.
    """

    def __init__(self, codes: np.ndarray, last: int, limit: int):
        self.codes, self.last, n = codes, last, len(codes)
        self.low, self.high = -(limit // DELETE) - 1, limit // INSERT + 1
        offsets = np.arange(self.low, self.high + 1)
        inserts = INSERT * offsets
        self.rows = np.full((n + 1, len(offsets) + 1), _NEVER)
        self.rows[n, :-1] = np.where(offsets >= 0, inserts, _NEVER)
        for i in range(n - 1, -1, -1):
            below, roles = self.rows[i + 1], offsets + (n - i)
            best = DELETE + below[1:]
            if codes[i] % 4 < 2:
                match = (self.role(roles) == codes[i] // 4)
                kept = below[:-1] + np.where(match, 0, REROLE) + TRUNCATED * (codes[i] % 4)
                best = np.minimum(best, np.where(roles > 0, kept, _NEVER))
            best = np.where(roles >= 0, best, _NEVER)
            self.rows[i, :-1] = np.minimum(np.minimum.accumulate(best - inserts) + inserts, _NEVER)

    def role(self, left):
        """Role (1 user, 2 assistant) that stands ``left`` places before the end, counted from 1."""
        return np.where(left % 2 == 1, self.last, 3 - self.last)

    def cost(self, i: int, m: int) -> int:
        at = m - (len(self.codes) - i) - self.low
        return int(self.rows[i, at]) if m >= 0 and 0 <= at < self.rows.shape[1] - 1 else _NEVER

    def lengths(self, i: int, parity: int) -> range:
        """Numbers of roles with this parity, one at least, that turns from ``i`` on may be aligned to."""
        left = len(self.codes) - i
        first = max(1, left + self.low)
        return range(first + (first - parity) % 2, left + self.high + 1, 2)

    def audit(self, i: int, m: int) -> str:
        """The first in ASCII order of the cheapest edits from ``(i, m)`` to the end."""
        edits, n = [], len(self.codes)
        while i < n or m:
            cost = self.cost(i, m)
            if i < n and cost == DELETE + self.cost(i + 1, m):
                edits.append("D")
                i += 1
            elif m and cost == INSERT + self.cost(i, m - 1):
                edits.append("I")
                m -= 1
            else:
                edits.append("K" if self.role(m) == self.codes[i] // 4 else "R")
                i, m = i + 1, m - 1
        return "".join(edits)


def _incumbent(codes: np.ndarray) -> int:
    """Cost of an alignment that is always possible, from any role to any: rename what cannot be kept, fill the ends."""
    live = codes[codes % 4 < 2]
    plain = TRUNCATED * int((live % 4).sum()) + DELETE * (len(codes) - len(live))
    wanted = 1 + np.arange(len(live)) % 2
    wrong = [int((live // 4 != role).sum()) for role in (wanted, 3 - wanted)]
    return plain + REROLE * max(wrong) + 2 * INSERT


def _aligned(codes: np.ndarray, after: dict[str, tuple[int, str]], first: bool) -> dict[str, tuple[int, str]]:
    """Cheapest edits from each state before some turns to the end, given those from each state after them.

    States: ``start`` (nothing kept yet), ``system`` (a system turn, so a user
    must follow), ``user`` and ``assistant`` (whose turn it is next; a
    transcript may end when it is the user's).
    """
    n, limit = len(codes), _incumbent(codes)
    # What the last role is when a part ends in a state.
    tables = {state: _Target(codes, last, limit) for state, last in (("user", 2), ("assistant", 1)) if after[state][0] < _NEVER}

    def best(options: list[tuple[int, object]]) -> tuple[int, str]:
        least = min((cost for cost, _ in options), default=_NEVER)
        return (least, min(audit() for cost, audit in options if cost == least)) if least < _NEVER else (_NEVER, "")

    def from_turn(i: int, user_next: bool) -> list[tuple[int, object]]:
        return [(table.cost(i, m) + after[state][0], lambda t=table, m=m, s=state: t.audit(i, m) + after[s][1])
                for state, table in tables.items()
                for m in table.lengths(i, int((state == "user") != user_next))]

    def all_gone(state: str, i: int = 0) -> tuple[int, object]:
        return min(_NEVER, DELETE * (n - i) + after[state][0]), lambda: "D" * (n - i) + after[state][1]

    start = [all_gone("start"), *from_turn(0, True)]
    least = min(cost for cost, _ in start)
    for i in np.flatnonzero(codes < 2).tolist():  # a system turn can only be kept if all before it go
        so_far = DELETE * i + TRUNCATED * int(codes[i])
        if so_far > least:
            break
        rest = [all_gone("system", i + 1), *from_turn(i + 1, True)]
        start += [(so_far + cost, lambda i=i, audit=audit: "D" * i + "K" + audit()) for cost, audit in rest if cost < _NEVER]
        least = min(cost for cost, _ in start)
    if first:
        return {"start": best(start)}
    return {"start": best(start), "system": best([all_gone("system"), *from_turn(0, True)]),
            "user": best([all_gone("user"), *from_turn(0, True)]),
            "assistant": best([all_gone("assistant"), *from_turn(0, False)])}


def cheapest_edits(codes: np.ndarray) -> tuple[int, str]:
    """Least cost and edits (Delete, Insert, Keep, Rerole) that bring turns into the form ``(s?(ua)+)?``.

    The turns are aligned to that form at every length that the cost of a
    simple repair leaves open; of equally cheap alignments the one whose
    edits come first in ASCII order is taken. Time grows in proportion to the
    number of turns.
    """
    state = {"start": (0, ""), "system": (_NEVER, ""), "user": (0, ""), "assistant": (_NEVER, "")}
    for at in range((len(codes) - 1) // PART * PART, -1, -PART):
        state = _aligned(codes[at:at + PART], state, at == 0)
    return state["start"]


def _numbers(codes: str) -> np.ndarray:
    return np.frombuffer(codes.encode(), np.uint8).astype(np.int64) - ord("A")


def _audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    legal = np.zeros((4, 4), bool)
    legal[[0, 1, 2], [1, 2, 1]] = True
    for batch in batches:
        out = []
        for codes in map(_numbers, batch["codes"]):
            cost, audit = cheapest_edits(codes)
            faults, initials = np.bincount(codes % 4, minlength=4).tolist(), codes // 4
            out.append((*faults[1:], int((~legal[initials[:-1], initials[1:]]).sum()), cost, audit))
        batch[[*FAULTS, "illegal", "cost", "audit"]] = pd.DataFrame(out, index=batch.index, columns=range(6))
        yield batch[["key", "starts", "sizes", *FAULTS, "illegal", "cost", "audit"]]


def _edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The repaired transcript as rows: where each turn comes from and its new role, if any.

    An inserted turn comes from nowhere; it gets a negative source of its own,
    so that a join by source does not gather such turns in one task.
    """
    def rows(keys: list, edits: list[tuple]) -> pd.DataFrame:
        place, source, role = map(np.concatenate, zip(*edits))
        return pd.DataFrame({"key": np.repeat(np.array(keys, object), [len(e[0]) for e in edits]),
                             "place": place, "source": source, "new_role": role})

    for batch in batches:
        keys, found, held = [], [], 0
        for key, starts, sizes, audit in zip(batch["key"], batch["starts"], batch["sizes"], batch["audit"]):
            edits = np.frombuffer(audit.encode(), np.uint8)
            source = -1 - starts[0] - np.arange(len(edits))
            source[edits != ord("I")] = np.concatenate([np.arange(a, a + n) for a, n in zip(starts, sizes)])
            stays = edits != ord("D")
            edits, source = edits[stays], source[stays]
            # The form alternates to its end, an assistant's turn.
            role = np.where((len(edits) - np.arange(len(edits))) % 2 == 1, "assistant", "user").astype(object)
            role[edits == ord("K")] = None
            keys.append(key)
            found.append((np.arange(1, len(edits) + 1), source, role))
            held += len(edits)
            if held > 1 << 16:
                yield rows(keys, found)
                keys, found, held = [], [], 0
        if keys:
            yield rows(keys, found)


class RepairedConversations(NamedTuple):
    """Audits of transcripts, one row each, and their repaired turns."""

    audits: DataFrame
    turns: DataFrame


def repair_conversations(spark: SparkSession, conversations: DataFrame) -> RepairedConversations:
    """Find the faults of transcripts and repair them with the cheapest edits.

    ``conversations`` has columns ``conv_id``, ``turn``, ``role`` and ``text``;
    others are ignored. Turns are taken in the order of ``turn`` (nulls
    first), then role and text. A turn is at fault if it is blank, repeats
    role and text of an earlier turn, or stops without ``.``, ``!`` or ``?``;
    the first of these counts. A good transcript is a system turn, if any,
    and then pairs of a user's and an assistant's turn.

    Keeping a turn is free, changing its role or inserting an empty one costs
    3, deleting one 4. Blank and repeated turns must go; a truncated turn that
    stays costs 3 more. A null or unknown role fits nowhere, a null text is
    blank, and turns with a null ``conv_id`` make up one transcript. An empty
    table gives empty results.

    * ``audits``: ``(conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit)``;
      ``gaps`` are missing turn numbers, ``illegal`` neighbours whose roles may
      not follow each other, ``audit`` the initials of all edits in order.
    * ``turns``: ``(conv_id, place, role, text)`` of the repaired transcripts.

    Rows are sorted over all tasks, so a long transcript is spread over
    several. Only one letter for each of its turns comes together in one place.
    """
    path = scratch_path(spark, "conversations")
    kind = conversations.schema["conv_id"].dataType
    order = ["key", "turn", "role"]
    (conversations.select(F.col("conv_id").cast("string").alias("key"), "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))
     .repartitionByRange(*order).sortWithinPartitions(*order, "text")
     .withColumns({"row": F.monotonically_increasing_id(), "part": F.spark_partition_id()})
     .write.parquet(f"{path}/rows"))
    rows = spark.read.parquet(f"{path}/rows")

    said = F.rtrim("text", F.lit(_BLANKS))
    same = F.md5(F.concat(F.coalesce(F.length("key"), F.lit(-1)), F.lit(":"), F.length("role"), F.lit(":"),
                          F.coalesce("key", F.lit("")), "role", "text"))
    seen = rows.select("key", "part", "row", F.substring("role", 1, 1).alias("initial"), same.alias("same"),
                       (said == "").alias("is_blank"), F.substring(said, -1, 1).isin(*".!?").alias("is_whole"))
    # Most turns are said once; only the others need to meet again.
    first = (seen.where(~F.col("is_blank")).groupBy("same").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("times"))
             .where("times > 1").select("same", "first"))
    fault = (F.when(F.col("is_blank"), 2).when(F.col("row") > F.col("first"), 3).when(~F.col("is_whole"), 1).otherwise(0))
    initial = F.coalesce(*[F.when(F.col("initial") == c, i) for i, c in enumerate(INITIALS)], F.lit(3))
    code = F.char(F.lit(ord("A")) + 4 * initial + fault)
    parts = (seen.join(first, "same", "left").groupBy("key", "part")
             .agg(F.min("row").alias("start"), F.count(F.lit(1)).alias("size"),
                  F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("row", code.alias("code")))),
                                           lambda x: x["code"]), "").alias("codes")))
    whole = (parts.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "size", "codes"))).alias("parts"))
             .select("key", F.col("parts.start").alias("starts"), F.col("parts.size").alias("sizes"),
                     F.array_join("parts.codes", "").alias("codes")))
    counts = "truncated bigint, blank bigint, duplicate bigint, illegal bigint, cost bigint, audit string"
    whole.mapInPandas(_audit, f"key string, starts array<bigint>, sizes array<bigint>, {counts}").write.parquet(f"{path}/audits")
    audits = spark.read.parquet(f"{path}/audits")

    gaps = (rows.where("turn is not null").groupBy("key").agg(
        (F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).cast("bigint").alias("gaps")))
    edits = audits.mapInPandas(_edits, "key string, place bigint, source bigint, new_role string")
    turns = (edits.join(rows.select(F.col("row").alias("source"), "role", "text"), "source", "left")
             .select("key", "place", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))
    named = lambda df: df.select(F.col("key").cast(kind).alias("conv_id"), *[c for c in df.columns if c != "key"])
    return RepairedConversations(
        named(audits.join(gaps, audits["key"].eqNullSafe(gaps["key"]), "left").select(
            audits["key"], F.coalesce("gaps", F.lit(0)).alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit")),
        named(turns))


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each run of rows with the same key; no text is held longer than its batch."""
    key = digest = None
    for batch in batches:
        for own, line in zip(batch["key"], batch["line"]):
            if digest is None or own != key:
                if digest is not None:
                    yield pd.DataFrame({"key": [key], "repaired_sha256": [digest.hexdigest()]})
                key, digest = own, hashlib.sha256(line.encode())
            else:
                digest.update(b"\n" + line.encode())
    if digest is not None:
        yield pd.DataFrame({"key": [key], "repaired_sha256": [digest.hexdigest()]})


def audited_conversations(spark: SparkSession, conversations: DataFrame) -> DataFrame:
    """The audits of ``repair_conversations`` with the SHA-256 of each repaired transcript as ``role:text`` lines.

    The lines of one transcript are hashed in order, so one task reads all of them, but never holds them.
    """
    repaired = repair_conversations(spark, conversations)
    lines = (repaired.turns.select(F.col("conv_id").cast("string").alias("key"), "place", F.concat_ws(":", "role", "text").alias("line"))
             .repartition("key").sortWithinPartitions("key", "place"))
    digests = lines.select("key", "line").mapInPandas(_digest, "key string, repaired_sha256 string")
    audits = repaired.audits
    return (audits.join(digests, audits["conv_id"].cast("string").eqNullSafe(digests["key"]), "left").drop("key")
            .withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))))
