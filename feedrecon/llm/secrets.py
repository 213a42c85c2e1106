"""Find keys, passwords and tokens in texts, with built-in functions only.

Patterns find secrets by their form: assignments to telling names, access key ids
and long hexadecimal strings. Other long strings are put to a battery of randomness
tests against the encoding they seem to be in: chi-squared uniformity over its
alphabet, a runs test and serial correlation. A string counts as a secret when the
tests do not reject that it is random. Rejections within a text are made at a
controlled false-discovery rate, weighted by length, since a long string gives the
tests more to go by; so real keys are rarely thrown out, and long names and paths
are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.llm.spans import count_kind, find_spans, let, listed, replace_spans, running
from feedrecon.llm.tables import read_table

ASSIGN = (r"(?i:(password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?"
          r"([A-Za-z0-9+/_.=-]+)")
ACCESS = "AKIA[A-Z0-9]++"
HEX = "[0-9a-f]{32,}+"
BASE_KINDS = ("assign", "access", "hex")

# Whole runs of at least 20 characters of an encoding that hold a digit.
CANDIDATE = "(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*+[0-9])[A-Za-z0-9+/_-]{20,}+"
FALSE_DISCOVERY_RATE = 0.05
BINS = 8  # equal parts of an alphabet: 20 characters put 2.5 into each

DIGITS, LOWER = "0123456789", "abcdefghijklmnopqrstuvwxyz"
# The order means nothing to a random string. Where one case makes up the letters, they
# stand from common to rare, so that words fill the first bins and are told apart.
COMMON_FIRST = "etaoinshrdlucmfwypgbvkxjqz"
ALPHABETS = {"hex": DIGITS + LOWER[:6], "base32": COMMON_FIRST + "234567", "base36": COMMON_FIRST + DIGITS,
             "base64": LOWER.upper() + LOWER + DIGITS + "+/"}


def _symbols(value: Column) -> Column:
    """struct<size, codes>: the inferred encoding's alphabet size and each character's place in it."""
    def placed(name: str, text: Column) -> Column:
        chars = F.filter(F.split(text, ""), lambda c: c != "")
        return F.struct(F.lit(len(ALPHABETS[name])).alias("size"), F.transform(
            chars, lambda c: F.instr(F.lit(ALPHABETS[name]), c) - 1).alias("codes"))

    # All but base64 are written in either case, but not in both at once.
    return (F.when(value.rlike("^([0-9a-f]+|[0-9A-F]+)$"), placed("hex", F.lower(value)))
            .when(value.rlike("^([a-z2-7]+|[A-Z2-7]+)$"), placed("base32", F.lower(value)))
            .when(value.rlike("^([0-9a-z]+|[0-9A-Z]+)$"), placed("base36", F.lower(value)))
            .otherwise(placed("base64", F.translate(value, "-_", "+/"))))


def _tail(z: Column) -> Column:
    """The probability of a normal value above ``z``, to about 0.0002."""
    return 1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z))


def randomness(value: Column) -> Column:
    """How well the characters of ``value`` fit a random string: the battery's p-value."""
    def battery(s: Column) -> Column:
        codes, size = s["codes"], s["size"]
        n = F.size(codes).cast("double")
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda a, x: a + x)
        in_bin = lambda b: F.size(F.filter(codes, lambda c: F.floor(c * BINS / size) == b))
        # Bins differ by one character where BINS does not divide the alphabet.
        due = lambda b: n * (F.ceil((b + 1) * size / BINS) - F.ceil(b * size / BINS)) / size
        chi = total(F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)),
                                lambda b: F.pow(in_bin(b) - due(b), F.lit(2)) / due(b)))
        df = BINS - 1
        uniform = _tail((F.cbrt(chi / df) - (1 - 2 / (9 * df))) / (2 / (9 * df)) ** 0.5)

        high = lambda c: F.when(c * 2 >= size, 1.0).otherwise(0.0)
        pairs = F.arrays_zip(F.slice(codes, 1, F.size(codes) - 1).alias("a"),
                             F.slice(codes, 2, F.size(codes) - 1).alias("b"))
        changes = total(F.transform(pairs, lambda p: F.abs(high(p["a"]) - high(p["b"]))))
        runs = _tail(F.abs(changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)) * 2

        # Centre and variance are those of the whole alphabet, not of the sample.
        mean, variance = (size - 1) / 2, (size * size - 1) / 12
        products = total(F.transform(pairs, lambda p: (p["a"] - mean) * (p["b"] - mean)))
        serial = _tail(F.abs(products / variance) / F.sqrt(n - 1)) * 2
        return F.least(F.lit(1.0), 3 * F.least(uniform, runs, serial))

    return let(_symbols(value), battery)


def _kept(tested: Column) -> Column:
    """The candidates that a length-weighted Benjamini-Hochberg procedure does not reject."""
    def keep(c: Column) -> Column:
        mean = F.aggregate(c, F.lit(0.0), lambda a, s: a + (s["end"] - s["start"])) / F.size(c)
        weighed = F.transform(c, lambda s: s["p"] * mean / (s["end"] - s["start"]))
        limit = F.array_max(F.filter(F.array_sort(weighed), lambda p, i: p * F.size(c) <= (i + 1) * FALSE_DISCOVERY_RATE))
        return let(F.struct(mean.alias("mean"), F.coalesce(limit, F.lit(-1.0)).alias("limit")), lambda m: F.filter(
            c, lambda s: s["p"] * m["mean"] / (s["end"] - s["start"]) > m["limit"]))

    return let(tested, lambda c: F.when(F.size(c) > 0, keep(c)).otherwise(c))


def _apart(others: Column, found: Column) -> Column:
    """The random strings ``others`` that do not overlap a span in ``found``; both as in ``secret_spans``."""
    def free(every: Column) -> Column:
        # The last end of those before it, or the start of the next one, tells of an overlap.
        ends = running(F.transform(every, lambda s: F.when(s["kind"] == "random", 0).otherwise(s["end"])), F.lit(0), F.greatest)
        follows = lambda s, after: F.coalesce((after["kind"] == "random") | (after["start"] >= s["end"]), F.lit(True))
        return let(ends, lambda end: F.filter(every, lambda s, i: (s["kind"] == "random") & (end[i] <= s["start"])
                                              & follows(s, F.get(every, i + 1))))

    return let(others, lambda o: F.when(F.size(o) > 0, let(F.array_sort(F.concat(o, found)), free)).otherwise(o))


def secret_spans(text: Column) -> Column:
    """array<struct<start,rank,end,kind,p>>, by start and then by kind.

    ``p`` is the randomness of strings that no pattern names (kind ``random``); they
    do not overlap the others.
    """
    def of(kind: str, spans: Column, p=lambda s: F.lit(None).cast("double")) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit([*BASE_KINDS, "random"].index(kind)).alias("rank"),
            s["end"].alias("end"), F.lit(kind).alias("kind"), p(s).alias("p")))

    named = F.concat(
        of("assign", find_spans(text, ASSIGN, lambda v: F.length(F.regexp_extract(v, ASSIGN, 2)) >= 8)),
        of("access", find_spans(text, ACCESS, lambda v: F.length(v) >= 16)),
        of("hex", find_spans(text, HEX)))

    def with_random(found: Column) -> Column:
        others = of("random", find_spans(text, CANDIDATE, lambda v: ~v.rlike("^[0-9_/+-]+$")), lambda s: randomness(s["value"]))
        return F.concat(found, _kept(_apart(others, found)))

    return F.array_sort(let(named, with_random))


def find_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """``docs`` with a column of the spans of secrets in each text.

    Rows stay as they are, repeated ones too; a null or empty text has no spans, and
    a column that is already named ``into`` is replaced.
    """
    return docs.withColumn(into, secret_spans(F.col(text)))


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span (in order of start) replaced by its kind in angle brackets."""
    return replace_spans(text, spans, lambda s: F.concat(F.lit("<"), s["kind"], F.lit(">")))


def secret_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: how many secrets of each named form, a digest of their places, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    spans = F.col("secrets")
    return found.select(
        "doc_id", *(count_kind(spans, k).alias(f"n_{k}") for k in BASE_KINDS),
        F.sha2(listed(F.filter(spans, lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        listed(spans).alias("spans"))
