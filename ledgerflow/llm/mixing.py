"""Mix text sources by temperature and realise the mixture as passes over shuffled documents."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.session import checkpoint_root, scratch_path

MAX_REPETITION = 2.0
#: Ranges of shuffled order in which tokens are summed to find the end of a partial pass.
RANGES = 4096
#: Up to so many sources, about 100 bytes each, the plan is sent to all tasks.
SENT_SOURCES = 100_000


def token_count(text_col: Column) -> Column:
    """Words between ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_tokens(rows: DataFrame) -> DataFrame:
    """Tokens and documents of each source; documents without a source form one of their own."""
    return rows.groupBy("source").agg(F.sum("tokens").alias("tokens"), F.count(F.lit(1)).alias("documents"))


def _measures(sources: DataFrame, tokens: int, exponents: list[float], budget: float | None) -> list[dict]:
    """Entropy and highest repetition of the weights at each exponent, from one aggregation."""
    share = sources.where("tokens > 0").withColumn("share", F.col("tokens") / F.lit(max(1, tokens)))
    columns = []
    for k, a in enumerate(exponents):
        power = F.pow("share", F.lit(a))
        columns += [F.sum(power).alias(f"sum{k}"), F.sum(power * F.log("share")).alias(f"log{k}"),
                    F.max(F.pow("share", F.lit(a - 1))).alias(f"most{k}"),
                    F.min(F.pow("share", F.lit(a - 1))).alias(f"least{k}")]
    row = share.agg(*columns).first()
    out = []
    for k, a in enumerate(exponents):
        if not tokens:
            out.append({"entropy": 0.0, "repetition": 1.0, "budget": 0.0, "sum": 1.0, "tokens": 0})
            continue
        norm = row[f"sum{k}"]
        # Passes over a source are budget * weight / tokens; without a budget the least is one.
        own = budget if budget is not None else tokens * norm / (row[f"least{k}"] or 1e-300)
        out.append({"entropy": math.log(norm) - a * row[f"log{k}"] / norm, "budget": own, "sum": norm,
                    "repetition": own * row[f"most{k}"] / norm / tokens, "tokens": tokens})
    return out


def find_exponent(sources: DataFrame, *, budget: float | None = None, max_repetition: float | None = MAX_REPETITION,
                  target_entropy: float | None = None, rounds: int = 8) -> tuple[float, dict]:
    """Exponent of the source shares and the measures of the mixture it gives.

    0 makes all sources equal, 1 leaves the shares as they are, and more
    favours large sources. Bisection finds the flattest mixture whose entropy
    (in nats) is at most ``target_entropy`` and that passes over no source
    more than ``max_repetition`` times. Entropy falls as the exponent grows.
    Repetition is least at 1. Each round measures 15 exponents in one
    aggregation, which is four halvings of the interval.

    Raises ``ValueError`` if no exponent keeps both limits: the budget needs
    more repetition even for the shares as they are, several largest sources
    are equal, or the target asks for too much of the largest one.
    """
    tokens = sources.agg(F.sum("tokens")).first()[0] or 0
    measures = lambda exponents: _measures(sources, tokens, exponents, budget)
    repeats = lambda m: max_repetition is not None and m["repetition"] > max_repetition * (1 + 1e-12)
    mixed = lambda m: target_entropy is not None and m["entropy"] > target_entropy + 1e-12

    flat, natural = measures([0.0, 1.0])
    if repeats(natural):
        raise ValueError(f"{budget:.0f} tokens need {natural['repetition']:.2f} passes over {tokens} tokens, "
                         f"more than {max_repetition}")
    if not repeats(flat) and not mixed(flat):
        return 0.0, flat
    low, high, too_flat = 0.0, 1.0, lambda m: repeats(m) or mixed(m)
    if mixed(natural):
        steeper = [2.0 ** k for k in range(1, 9)]
        reached = [e for e, m in zip(steeper, measures(steeper)) if not mixed(m)]
        if not reached:
            raise ValueError(f"no temperature brings the entropy of these sources down to {target_entropy}")
        low, high, too_flat = reached[0] / 2, reached[0], mixed
    for _ in range(rounds):
        inner = [low + (high - low) * k / 16 for k in range(1, 16)]
        flags = [too_flat(m) for m in measures(inner)]
        at = flags.index(False) if False in flags else 15
        low, high = ([low, *inner][at], [*inner, high][at])
    found = measures([high])[0]
    if repeats(found):
        raise ValueError(f"an entropy of {target_entropy} takes {found['repetition']:.2f} passes over a source, "
                         f"more than {max_repetition}")
    return high, found


def _row_key(id_col: Column, text_col: Column) -> Column:
    return F.xxhash64(id_col, text_col)


def _place(key: Column, turn: Column) -> Column:
    """Place of a document in the shuffled order of one pass, from 0 to 1."""
    return (F.xxhash64(key, turn.cast("int")).cast("double") / F.lit(2.0 ** 64)) + F.lit(0.5)


def plan_mixture(spark: SparkSession, documents: DataFrame, *, budget_tokens: float | None = None,
                 max_repetition: float | None = MAX_REPETITION, target_entropy: float | None = None,
                 id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How often to pass over each source so that its tokens meet the target weight.

    One row a source: ``source``, ``tokens``, ``documents``, ``weight``,
    ``passes`` (a fraction), ``whole`` passes, and ``cut``, the place in the
    shuffled order at which the last, partial pass ends (0 if there is none).
    Without ``budget_tokens`` the budget is the least that passes over every
    source once, so no document is left out. A source without any token is
    passed over once. ``find_exponent`` says which targets cannot be met.

    The order of a pass is a hash of the document and the number of the pass.
    Its end is found from token sums over ranges of that order and then in the
    one range in which the budget runs out, so a source is never sorted whole.
    """
    checkpoint_root(spark)
    path = scratch_path(spark, "mixture")
    documents.select(F.col(source_col).cast("string").alias("source"), token_count(F.col(text_col)).alias("tokens"),
                     _row_key(F.col(id_col), F.col(text_col)).alias("key")).write.parquet(path)
    rows = spark.read.parquet(path)
    sources = source_tokens(rows).checkpoint()
    exponent, at = find_exponent(sources, budget=budget_tokens, max_repetition=max_repetition,
                                 target_entropy=target_entropy)
    weight = F.when(F.col("tokens") > 0, F.pow(F.col("tokens") / max(1, at["tokens"]), F.lit(exponent)) / at["sum"])
    passes = F.round(F.coalesce(F.lit(float(at["budget"])) * F.col("weight") / F.col("tokens"), F.lit(1.0)), 9)
    plan = (sources.withColumn("weight", F.coalesce(weight, F.lit(0.0))).withColumn(
        "passes", F.when(F.col("tokens") > 0, passes).otherwise(F.lit(1.0)))
        .withColumn("whole", F.floor("passes").cast("int"))
        .withColumn("rest", (F.col("passes") - F.col("whole")) * F.col("tokens")).checkpoint())
    partial = plan.where("rest > 0").select(F.col("source").alias("name"), "whole", "rest")
    placed = (rows.join(partial, F.col("source").eqNullSafe(F.col("name")))
              .select("name", "rest", "tokens", "key", _place(F.col("key"), F.col("whole")).alias("place"))
              .withColumn("range", F.floor(F.col("place") * RANGES)))
    sums = placed.groupBy("name", "rest", "range").agg(F.sum("tokens").alias("sum"))
    upto = F.sum("sum").over(Window.partitionBy("name").orderBy("range"))
    last = (sums.withColumn("before", upto - F.col("sum")).where("before < rest and before + sum >= rest")
            .select(F.col("name").alias("in_name"), F.col("range").alias("in_range"), "before"))
    inside = placed.join(last, F.col("name").eqNullSafe(F.col("in_name")) & (F.col("range") == F.col("in_range")))
    start = F.sum("tokens").over(Window.partitionBy("name").orderBy("place", "key")
                                 .rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens") + F.col("before")
    cuts = (inside.withColumn("start", start).where("start < rest")
            .groupBy(F.col("name").alias("cut_name")).agg(F.max("place").alias("cut")))
    return (plan.join(cuts, F.col("source").eqNullSafe(F.col("cut_name")), "left")
            .select("source", "tokens", "documents", "weight", "passes", "whole",
                    F.coalesce("cut", F.lit(0.0)).alias("cut")).checkpoint())


def realise_mixture(documents: DataFrame, plan: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    source_col: str = "source") -> DataFrame:
    """One row for each time a document is used, with ``mix_pass``, ``mix_position`` and ``mix_weight`` added.

    Columns of these names are replaced. Each pass over a source is a new
    permutation of its documents. Sorted by ``mix_position``, from 0 to 1, the
    rows hold the target weights from beginning to end. The documents are not
    shuffled if the plan has at most ``SENT_SOURCES`` rows; else they are joined
    by source, where adaptive execution splits large sources.
    """
    added = ("mix_pass", "mix_position", "mix_weight")
    own = [c for c in documents.columns if c not in added]
    use = plan.select(F.struct("source", "weight", "passes", "whole", "cut").alias("mix_plan"))
    if plan.limit(SENT_SOURCES + 1).count() <= SENT_SOURCES:
        use = F.broadcast(use)
    joined = documents.select(F.struct(*own).alias("row")).join(
        use, F.col("row")[source_col].cast("string").eqNullSafe(F.col("mix_plan.source")))
    key, plan_row = _row_key(F.col("row")[id_col], F.col("row")[text_col]), F.col("mix_plan")
    partly = (plan_row["cut"] > 0) & (_place(key, plan_row["whole"]) <= plan_row["cut"])
    turns = F.filter(F.sequence(F.lit(0), plan_row["whole"]), lambda k: (k < plan_row["whole"]) | partly)
    used = joined.select("row", "mix_plan", key.alias("key"), F.explode(turns).alias("turn"))
    # The partial pass ends at the cut in its own order and at the end of the mixture.
    place = _place(F.col("key"), F.col("turn")) * F.when(
        F.col("turn") < plan_row["whole"], 1.0).otherwise((plan_row["passes"] - plan_row["whole"]) / plan_row["cut"])
    return used.select("row.*", F.col("turn").alias("mix_pass"),
                       ((F.col("turn") + place) / plan_row["passes"]).alias("mix_position"),
                       plan_row["weight"].alias("mix_weight"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Schedule of the temperature mixture: every use of every document, with its place in the training order."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    uses = realise_mixture(documents, plan_mixture(spark, documents))
    return uses.select("doc_id", "source", "mix_pass", "mix_position", "mix_weight")
