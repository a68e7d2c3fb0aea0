"""Secrets in texts: known shapes, plus strings that pass for random.

Known shapes are assigned passwords and tokens, access keys and long hex runs.
Other long strings are read in the encoding their characters suggest (decimal,
hex, base32, base36 or base64) and put through three tests of randomness: chi-squared
uniformity over the encoding's alphabet, the runs test around its middle, and
the correlation of neighbouring symbols. Fisher's method joins the three
p-values; within each length class the Benjamini-Hochberg step then decides
which strings are not random. The rest are reported. Everything is built-in SQL
functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.storage import stored

ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
LONG_HEX = r"[0-9a-f]{24,}"
ENCODED = r"[A-Za-z0-9+/_-]{20,}"

# Alphabets in the order in which they are tried; the first that covers a string names its encoding.
DECIMAL = "0123456789"
HEX = "0123456789abcdef"
UPPER_HEX = "0123456789ABCDEF"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE36 = "0123456789abcdefghijklmnopqrstuvwxyz"
UPPER_BASE36 = BASE36.upper()
BASE64 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"

FALSE_DISCOVERY_RATE = 0.05
# p-values are gathered in steps of a tenth of a decade, down to this many steps.
LOWEST_STEP = 300


def spans_of(text: Column, pattern: str) -> Column:
    """Non-overlapping matches, leftmost first: array of (start, end, value) in code points."""
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    zero = F.struct(F.lit(0).alias("at"),
                    F.lit(None).cast("array<struct<start:int,end:int,value:string>>").alias("found"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.char_length(pair["gap"])
        end = start + F.char_length(pair["hit"])
        span = F.array(F.struct(start.alias("start"), end.alias("end"), pair["hit"].alias("value")))
        return F.struct(end.alias("at"), F.concat(F.coalesce(state["found"], F.slice(span, 1, 0)), span).alias("found"))

    pairs = F.zip_with(F.slice(gaps, 1, F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    found = F.aggregate(pairs, zero, add)["found"]
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    return F.when(F.regexp(text, F.lit(pattern)), found).otherwise(none)


def _two_sided(z: Column) -> Column:
    """Two-sided p-value of a standard normal, by the logistic approximation."""
    return 2 / (1 + F.exp(1.5976 * F.abs(z) + 0.07056 * F.pow(F.abs(z), 3)))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often and deep ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def randomness(value: Column) -> Column:
    """p-value of "this string is random in its encoding"; null if it suggests no encoding.

    Every string with both letters and digits suggests one.
    """
    covers = [(r"^[0-9]+$", DECIMAL), (r"^(?=.*[0-9])[0-9a-f]+$", HEX), (r"^(?=.*[0-9])[0-9A-F]+$", UPPER_HEX),
              (r"^(?=.*[2-7])[A-Z2-7]+$", BASE32), (r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$", BASE36),
              (r"^(?=.*[0-9])(?=.*[A-Z])[0-9A-Z]+$", UPPER_BASE36),
              (r"^(?=.*[0-9])(?=.*[a-z])[^A-Z]+$", BASE36 + "+/"), (r"^(?=.*[0-9])(?=.*[A-Z])[^a-z]+$", UPPER_BASE36 + "+/"),
              (r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", BASE64)]
    alphabet = F.coalesce(*(F.when(value.rlike(pattern), F.lit(letters)) for pattern, letters in covers))
    plain = F.translate(value, "-_", "+/")
    return _once(F.struct(alphabet.alias("letters"), plain.alias("text")), lambda s: _once(
        F.transform(F.split(s["text"], ""), lambda c: F.call_function("instr", s["letters"], c).cast("double") - 1),
        lambda symbols: _joint_p(s["text"], s["letters"], symbols)))


def _joint_p(text: Column, letters: Column, symbols: Column) -> Column:
    """Fisher's joint p-value of the three tests; ``symbols`` are the text's places in the alphabet ``letters``."""
    size, count, zero = F.char_length(letters).cast("double"), F.char_length(text).cast("double"), F.lit(0.0)
    same = F.aggregate(F.split(letters, ""), zero, lambda total, letter: total + F.pow(
        count - F.char_length(F.replace(text, letter, F.lit(""))), 2.0))
    uniform = (same * size / count - count - (size - 1)) / F.sqrt(2 * (size - 1) * (1 - 1 / count))
    middle = (size - 1) / 2
    pairs = F.zip_with(F.slice(symbols, 1, F.size(symbols) - 1), F.slice(symbols, 2, F.size(symbols)),
                       lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = F.aggregate(pairs, zero, lambda n, p: n + F.when((p["a"] > middle) != (p["b"] > middle), 1.0).otherwise(0.0))
    runs = (changes - (count - 1) / 2) / (F.sqrt(count - 1) / 2)
    variance = (size * size - 1) / 12
    products = F.aggregate(pairs, zero, lambda n, p: n + (p["a"] - middle) * (p["b"] - middle))
    serial = products / (variance * F.sqrt(count - 1))
    return _once(-(F.log(_two_sided(uniform)) + F.log(_two_sided(runs)) + F.log(_two_sided(serial))),
                 lambda half: F.exp(-half) * (1 + half + half * half / 2))


def _step(p: Column) -> Column:
    return F.least(F.floor(-10 * F.log10(F.greatest(p, F.lit(1e-300)))), F.lit(LOWEST_STEP)).cast("int")


def _length_class(start: Column, end: Column) -> Column:
    """Doubling length classes, the last open-ended."""
    return F.least(F.floor(F.log2((end - start) / 20.0)), F.lit(7)).cast("int")


def not_random_steps(candidates: DataFrame, rate: float = FALSE_DISCOVERY_RATE) -> dict[int, int]:
    """Per length class, the smallest p-value step whose strings are declared not random.

    ``candidates`` has (length_class, step). Benjamini-Hochberg: the largest p
    with p <= rate * rank / count.
    """
    counts = candidates.groupBy("length_class", "step").count().collect()
    cuts = {}
    for own in {row["length_class"] for row in counts}:
        steps = sorted(((row["step"], row["count"]) for row in counts if row["length_class"] == own), reverse=True)
        total, rank = sum(n for _, n in steps), 0
        for step, n in steps:
            rank += n
            if 10 ** (-step / 10) <= rate * rank / total:
                cuts[own] = step
    return cuts


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and ``found``: array of (start, kind rank, kind, end, value), ordered by start, then kind.

    Kinds: assign, access, hex and random (strings that pass the tests and touch
    no other finding). Positions are code points, ends exclusive. Null and empty
    texts give an empty array. Repeated rows stay repeated.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    scanned = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    scanned = scanned.select("doc_id", spans_of(F.col("text"), ASSIGNED).alias("assign"),
                             spans_of(F.col("text"), ACCESS_KEY).alias("access"),
                             spans_of(F.col("text"), LONG_HEX).alias("hex"),
                             spans_of(F.col("text"), ENCODED).alias("encoded"))
    assigned = F.filter("assign", lambda s: F.char_length(F.regexp_extract(s["value"], ASSIGNED, 2)) >= 6)
    scanned = scanned.withColumn("assign", assigned)
    known = F.concat("assign", "access", "hex")
    free = F.filter("encoded", lambda s: ~F.exists(known, lambda k: (k["start"] < s["end"]) & (s["start"] < k["end"])))
    tested = F.transform(free, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                  s["value"].alias("value"), randomness(s["value"]).alias("p")))
    scanned = stored(scanned.withColumn("encoded", F.filter(tested, lambda s: s["p"].isNotNull())), "secret-candidates")

    candidates = scanned.select(F.explode("encoded").alias("s")).select(
        _length_class(F.col("s.start"), F.col("s.end")).alias("length_class"), _step(F.col("s.p")).alias("step"))
    cuts = not_random_steps(candidates)

    def kept(s: Column) -> Column:
        bar = F.lit(LOWEST_STEP + 1)
        for own, step in cuts.items():
            bar = F.when(_length_class(s["start"], s["end"]) == own, step).otherwise(bar)
        return _step(s["p"]) < bar

    def labelled(spans: Column, rank: int, kind: str) -> Column:
        return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(rank).alias("rank"),
                                                     F.lit(kind).alias("kind"), s["end"].alias("end"),
                                                     s["value"].alias("value")))

    found = F.concat(labelled(F.col("assign"), 0, "assign"), labelled(F.col("access"), 1, "access"),
                     labelled(F.col("hex"), 2, "hex"), labelled(F.filter("encoded", kept), 3, "random"))
    return scanned.select("doc_id", F.array_sort(found).alias("found"))


def secret_spans(spark, tables_dir: str) -> DataFrame:
    """Counts per kind, a digest of the known shapes and all spans, for every document."""
    found = scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def joined(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    def count(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(joined(F.filter("found", lambda s: s["rank"] < 3)), 256).alias("base_sha256"),
                        joined(F.col("found")).alias("spans"), count("random"))
