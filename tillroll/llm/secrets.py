"""Find secrets in documents: known forms, and strings that pass for random.

Known forms are matched by pattern. Beyond those, all long strings are tested for randomness
under the encoding they seem to use (decimal, hexadecimal, base 32 or base 64): are its symbols equally frequent (chi-squared), do values above and below the middle
alternate as chance has it (runs), and is each value independent of the one before (serial
correlation)? The three p-values are combined by Fisher's method.

Ordinary identifiers, paths and words fail these tests. Which strings are struck off as not
random is settled by false-discovery control over the whole corpus, in each band of
lengths by itself, since short strings give the tests little to go by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

#: Kind, pattern, group that must be long enough, its least length. Letters of a name are taken in either case.
FORMS = (
    (
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Strings that are tested for randomness.
CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
#: Pattern of each encoding and its symbols in order of value; the first that fits is inferred.
ENCODINGS = (
    (r"^[0-9]+$", "0123456789"),
    (r"^([0-9a-f]+|[0-9A-F]+)$", "0123456789abcdef"),
    (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    (r"^.+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
#: Lower ends of the length bands.
BANDS = (20, 32, 48, 96, 256)


def matches(text: Column, pattern: str, group: int = 0, least: int = 0) -> Column:
    """Matches of ``pattern`` as an array of (start, end, found), in code points; end is exclusive.

    Matches whose ``group`` is shorter than ``least`` are left out. Places follow from the
    lengths of the matches and of the parts between them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    tested = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern).alias("gap"), found.alias("found"), tested.alias("tested"))
    kind = "array<struct<start: int, end: int, found: string>>"
    start = F.struct(F.lit(0).alias("at"), F.array().cast(kind).alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.char_length(part["gap"])
        end = begin + F.coalesce(F.char_length(part["found"]), F.lit(0))
        span = F.struct(begin.alias("start"), end.alias("end"), part["found"].alias("found"))
        hit = F.char_length(part["tested"]) >= least
        return F.struct(end.alias("at"), F.when(hit, F.array_append(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    spans = F.aggregate(parts, start, step, lambda state: state["spans"])
    return F.when(F.regexp_like(text, F.lit(pattern)), spans).otherwise(F.array().cast(kind))


def _beyond(z: Column) -> Column:
    """The normal distribution's share above ``z``, by a logistic approximation good to 0.0002."""
    return 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0))))


def with_p_value(strings: DataFrame) -> DataFrame:
    """Adds to rows with a string ``found`` the p-value of "it is random in its encoding", near 0 for ordinary text."""
    values, n = F.col("_values"), F.size("_values").cast("double")
    code = F.rtrim(F.translate("found", "-_", "+/"), F.lit("="))
    symbols = F.lit("")
    for pattern, alphabet in reversed(ENCODINGS):
        symbols = F.when(F.regexp_like("found", F.lit(pattern)), F.lit(alphabet)).otherwise(symbols)
    own = F.when(F.char_length("_symbols") == 16, F.lower(code)).otherwise(code)
    kinds = F.char_length("_symbols").cast("double")
    total = lambda array: F.aggregate(array, F.lit(0.0), lambda a, x: a + x)
    next_to = lambda f: F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values) - 1), f)

    count = lambda v: F.size(F.filter(values, lambda x: x == v)).cast("double")
    chi = total(F.transform(F.array_distinct(values), lambda v: count(v) * count(v))) * kinds / n - n
    free = 2 / (9 * (kinds - 1))
    uneven = (F.cbrt(chi / (kinds - 1)) - (1 - free)) / F.sqrt(free)

    upper = F.size(F.filter(values, lambda v: v >= kinds / 2)).cast("double")
    turns = total(next_to(lambda a, b: ((a >= kinds / 2) != (b >= kinds / 2)).cast("double")))
    pairs = 2 * upper * (n - upper) / n
    spread = F.sqrt(pairs * F.greatest(pairs - 1, F.lit(0.0)) / (n - 1))
    # With all values on one side there is a single run, as far from chance as can be.
    runs = F.when(spread > 0, F.abs(turns - pairs) / spread).otherwise(F.sqrt(n))

    mean = total(F.transform(values, lambda v: v.cast("double"))) / n
    squares = total(F.transform(values, lambda v: (v - F.col("_mean")) * (v - F.col("_mean"))))
    products = total(next_to(lambda a, b: (a - F.col("_mean")) * (b - F.col("_mean"))))
    serial = F.when(squares > 0, F.abs(products) / squares * F.sqrt(n)).otherwise(F.sqrt(n))

    half = -F.ln(_beyond(uneven)) - F.ln(2 * _beyond(runs)) - F.ln(2 * _beyond(serial))
    return (
        strings.withColumn("_symbols", symbols)
        .withColumn("_values", F.transform(F.split(own, ""), lambda c: F.instr(F.col("_symbols"), c) - 1))
        .withColumn("_mean", mean)
        .withColumn("_half", half)
        .withColumn("p", F.exp(-F.col("_half")) * (1 + F.col("_half") + F.col("_half") * F.col("_half") / 2))
        .drop("_symbols", "_values", "_mean", "_half")
    )


def passing(strings: DataFrame, rate: float = 0.05) -> DataFrame:
    """The rows (found, p) that are not struck off as ordinary text.

    In each length band, strings are struck off up to the largest p-value at which the
    expected share of truly random ones among them is at most ``rate``. p-values are rounded
    up to twentieths of a power of ten, so the ranking is over a small table of counts.
    """
    band = F.size(F.filter(F.array(*map(F.lit, BANDS)), lambda b: b <= F.char_length("found")))
    ranked = strings.withColumns({"_band": band, "_step": F.floor(-20 * F.log10(F.greatest("p", F.lit(1e-50))))})
    all_of_band = Window.partitionBy("_band")
    struck = (
        ranked.groupBy("_band", "_step")
        .agg(F.count("*").alias("strings"))
        .withColumn("upto", F.sum("strings").over(all_of_band.orderBy(F.col("_step").desc())))
        .withColumn("all", F.sum("strings").over(all_of_band))
        .where(F.pow(F.lit(10.0), -F.col("_step") / 20) * F.col("all") <= rate * F.col("upto"))
        .groupBy("_band")
        .agg(F.min("_step").alias("_from"))
    )
    kept = ranked.join(struck, "_band", "left").where("_from IS NULL OR _step < _from")
    return kept.drop("_band", "_step", "_from")


def scan(docs: DataFrame, rate: float = 0.05) -> DataFrame:
    """One row per document: doc_id, and ``known`` and ``secrets``, arrays of (start, kind, end).

    ``known`` has the spans of the listed forms, ``secrets`` also those that pass for random
    (kind ``random``). Places are code points, ends exclusive. Arrays are sorted by start, then
    by the order of the forms. A null text counts as empty. Repeated rows are scanned each.
    """
    text = F.coalesce("text", F.lit(""))
    order = [name for name, *_ in FORMS] + ["random"]

    def spans(found: Column, kind: str) -> Column:
        at = lambda s: F.struct(s["start"].alias("start"), F.lit(order.index(kind)).alias("kind"), s["end"].alias("end"))
        return F.transform(found, at)

    known = F.concat(*[spans(matches(text, pattern, group, least), name) for name, pattern, group, least in FORMS])
    read = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.sort_array(known).alias("known"),
            matches(text, CANDIDATE).alias("strings"),
        )
    )
    strings = read.select("row", F.explode("strings").alias("s")).select("row", "s.*")
    random = (
        passing(with_p_value(strings), rate)
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", F.lit(order.index("random")).alias("kind"), "end")).alias("random"))
    )
    every = F.sort_array(F.concat("known", F.coalesce("random", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    names = F.array(*map(F.lit, order))
    named = lambda s: F.struct(s["start"], F.get(names, s["kind"]).alias("kind"), s["end"])
    return read.join(random, "row", "left").select(
        "doc_id", F.transform("known", named).alias("known"), F.transform(every, named).alias("secrets")
    )


def written(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
