"""Find secrets by fixed forms and by tests of randomness, with built-in column functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.personal_data import span_list
from ledgerflow.session import scratch_path

#: Kinds in the order in which spans with one start are listed: pattern, the group whose length counts, its least length.
FORMS = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
#: Runs that may be an encoded secret: long enough for the tests, with letters and digits. Equals signs only
#: pad the end, to 20 characters at least; one before more symbols parts a name from its value.
ENCODED = (r"(?<![A-Za-z0-9+/_-])(?=[+/_-]*[A-Za-z][A-Za-z+/_-]*[0-9]|[+/_-]*[0-9][0-9+/_-]*[A-Za-z])"
           r"(?:[A-Za-z0-9+/_-]{20,}+(?:=++(?![A-Za-z0-9+/_-]))?+|(?:[A-Za-z0-9+/_-]{19}=|[A-Za-z0-9+/_-]{18}==)=*+(?![A-Za-z0-9+/_-]))")
#: Encodings, narrowest first: the strings that they write, and their symbols in order.
ENCODINGS = {
    "hex": (r"^(?:[0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    "base32": (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    "base64": (r"^.*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
}
#: Share of false rejections among the strings held to be ordinary text.
FALSE_DISCOVERIES = 0.05
#: Steps of the rejection score in which strings are counted, and the highest step.
STEPS, HIGHEST = 20, 2000

SPAN = "array<struct<kind:string,start:bigint,end:bigint,value:string>>"


def matches(text: Column, pattern: str, kind: str, group: int = 0, least: int = 0) -> Column:
    """Spans of all matches, leftmost first and without overlap, whose ``group`` has ``least`` characters.

    Built-in functions give the matches and the text between them, but not
    where they are; the positions are sums of the lengths so far.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    pieces = F.arrays_zip(whole.alias("whole"), part.alias("part"), F.slice(F.split(text, pattern, -1), F.lit(1), F.size(whole)).alias("gap"))
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(SPAN).alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["gap"])
        end = begin + F.length(piece["whole"])
        span = F.struct(F.lit(kind).alias("kind"), begin.alias("start"), end.alias("end"), piece["whole"].alias("value"))
        spans = F.when(F.length(piece["part"]) >= least, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    # Most texts have no match, and then are read once and not split.
    return F.when(F.regexp_like(text, F.lit(pattern)), F.aggregate(pieces, start, step, lambda s: s["spans"])).otherwise(
        F.array().cast(SPAN))


def _count_of(text: Column, symbol: Column | str) -> Column:
    part = F.lit(symbol) if isinstance(symbol, str) else symbol
    return (F.length(text) - F.length(F.replace(text, part, F.lit("")))) / F.length(part)


def rejection(value: Column, symbols: str) -> Column:
    """How clearly a string is not random over ``symbols``: the largest of three tests, in standard deviations.

    * chi-squared: do all symbols occur equally often (made normal by the
      cube root of Wilson and Hilferty)?
    * runs: do symbols of the lower and the upper half alternate by chance?
    * serial correlation: does a symbol tell the next one?
    """
    n, size = F.length(value).cast("double"), len(symbols)
    squares = F.aggregate(F.split(F.lit(symbols), ""), F.lit(0.0), lambda total, c: total + F.pow(_count_of(value, c), F.lit(2)))
    spread = F.lit(2 / (9 * (size - 1)))
    uniform = (F.cbrt((squares * size / n - n) / (size - 1)) - (1 - spread)) / F.sqrt(spread)
    halves = F.translate(value, symbols, "0" * (size // 2) + "1" * (size - size // 2))
    runs = 1 + _count_of(halves, "01") + _count_of(halves, "10")
    alternating = F.abs(runs - (n + 1) / 2) / F.sqrt((n - 1) / 4)
    codes = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(symbols), c).cast("double"))
    zero = F.struct(*[F.lit(0.0).alias(x) for x in ("last", "sum", "squares", "products")])
    sums = F.aggregate(codes, zero, lambda s, x: F.struct(
        x.alias("last"), (s["sum"] + x).alias("sum"), (s["squares"] + x * x).alias("squares"),
        (s["products"] + s["last"] * x).alias("products")))
    variance = sums["squares"] / n - F.pow(sums["sum"] / n, F.lit(2))
    serial = F.when(variance > 0, F.abs(sums["products"] / (n - 1) - F.pow(sums["sum"] / n, F.lit(2))) / variance * F.sqrt(n))
    return F.greatest(uniform, alternating, F.coalesce(serial, F.lit(99.0)))


def tested(spans: Column) -> Column:
    """Add encoding, length class and rejection step to each span."""
    def test(span: Column) -> Column:
        value = F.rtrim(F.translate(span["value"], "-_=", "+/ "))
        encoding, score = F.lit(None).cast("string"), F.lit(99.0)
        for name, (form, symbols) in reversed(ENCODINGS.items()):
            fits = F.regexp_like(value, F.lit(form))
            encoding = F.when(fits, F.lit(name)).otherwise(encoding)
            score = F.when(fits, rejection(F.lower(value) if name == "hex" else value, symbols)).otherwise(score)
        # Twice the upper tail of the normal distribution, for three tests, as tenths of its exponent.
        tail = F.greatest(F.lit(0.0), (score * score / 2 + F.log(F.greatest(score, F.lit(1.0)) * 2.5066 / 6)) / 2.302585)
        return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        encoding.alias("encoding"), F.floor(F.log2(F.length(value))).cast("int").alias("size_class"),
                        F.least(F.floor(tail * STEPS), F.lit(HIGHEST)).cast("int").alias("step"))

    return F.transform(spans, test)


def rejection_limits(candidates: DataFrame, rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Step from which strings of an encoding and length class are held to be ordinary text.

    The procedure of Benjamini and Hochberg, for each class on its own: short
    strings give weak evidence, so they must not be judged by the level that
    many long ones set. Strings are counted by steps of their p-value, so this
    takes one small row for each class and step, whatever the amount of text.
    """
    group = Window.partitionBy("encoding", "size_class")
    counts = candidates.groupBy("encoding", "size_class", "step").agg(F.count(F.lit(1)).alias("strings"))
    passing = (counts.withColumn("upto", F.sum("strings").over(group.orderBy(F.desc("step"))))
               .withColumn("all", F.sum("strings").over(group))
               .where(F.pow(F.lit(10.0), -F.col("step") / STEPS) <= F.lit(rate) * F.col("upto") / F.col("all")))
    return passing.groupBy("encoding", "size_class").agg(F.min("step").alias("limit"))


def find_secrets(spark: SparkSession, documents: DataFrame, *, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Secrets in each whole text: ``(doc_id, secrets)``, one row for each row of ``documents``.

    ``secrets`` lists ``kind``, ``start`` and ``end`` by start and then by
    kind, in characters. Kinds are the fixed ``FORMS`` and ``random``: other
    long strings of letters and digits that no test of randomness rejects.
    Spans of one kind never overlap, and a random span doesn't overlap any
    other. Null and empty texts have no secrets.

    Spans are written to the shared scratch folder once; texts are not
    shuffled. Only the limits, one row for each encoding and power of two of
    the length, are sent to all tasks.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = F.concat(*[matches(text, pattern, kind, group, least) for kind, (pattern, group, least) in FORMS.items()])
    path = scratch_path(spark, "secrets")
    (documents.select(F.col(id_col).alias("doc_id"), base.alias("base"), matches(text, ENCODED, "random").alias("encoded"))
     .withColumn("encoded", F.filter("encoded", lambda e: ~F.exists(
         "base", lambda b: (b["start"] < e["end"]) & (e["start"] < b["end"]))))
     .select("doc_id", F.transform("base", lambda b: b.dropFields("value")).alias("base"), tested(F.col("encoded")).alias("encoded"))
     .write.parquet(path))
    found = spark.read.parquet(path)
    limits = rejection_limits(found.select(F.explode("encoded").alias("e")).select("e.*"))
    # At most one row for each encoding and power of two, whatever the data.
    limit_of = {f"{row['encoding']}:{row['size_class']}": row["limit"] for row in limits.collect()}
    table = F.create_map(*[F.lit(x) for entry in ({"": 0} | limit_of).items() for x in entry])
    random = F.filter("encoded", lambda e: e["step"] < F.coalesce(
        table[F.concat_ws(":", e["encoding"], e["size_class"])], F.lit(HIGHEST + 1)))
    spans = F.concat("base", F.transform(random, lambda e: F.struct(e["kind"], e["start"], e["end"])))
    place = F.create_map(*[x for k, kind in enumerate((*FORMS, "random")) for x in (F.lit(kind), F.lit(k))])
    keyed = F.transform(spans, lambda s: F.struct(s["start"].alias("start"), place[s["kind"]].alias("place"),
                                                  s["end"].alias("end"), s["kind"].alias("kind")))
    ordered = F.transform(F.array_sort(keyed), lambda s: F.struct(
        s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.select("doc_id", ordered.alias("secrets"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts of the fixed forms, a digest of them, and all spans."""
    found = find_secrets(spark, spark.read.parquet(f"{root}/documents.parquet"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    return found.select("doc_id", *map(count, FORMS), F.sha2(span_list(base), 256).alias("base_sha256"),
                        span_list(F.col("secrets")).alias("spans"))
