"""Finding credentials in whole texts with built-in functions only.

Three patterns give the known forms: values assigned to names such as ``password``, cloud access keys
and long runs of hex digits. To these a randomness test battery adds strings that no pattern knows.
For each long run of key characters it infers the encoding and asks

* whether the characters are spread more evenly over that alphabet than in words (chi-squared),
* whether high and low characters alternate as often as by chance (runs test),
* whether a character predicts the next one (serial correlation).

The evidence of the first test grows with the string's length. The strings of one text compete under a
false-discovery rate, so a long text with many candidates does not gather false alarms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX_RUN = r"[0-9a-f]{24,}"
KEY_LIKE = r"[A-Za-z0-9+/_=-]{20,}"

#: Encodings by the pattern that a whole string fits: alphabet, and the excess of the chi-squared
#: statistic per character that ordinary words written in that alphabet have.
ENCODINGS = (
    (r"^[0-9a-f]+$", "0123456789abcdef", 0.9),
    (r"^[0-9A-F]+$", "0123456789ABCDEF", 0.9),
    (r"^[A-Z2-7]+=*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", 1.2),
    (r"^.*$", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", 3.2),
)
#: Share of false alarms among the strings that the tests add.
FALSE_DISCOVERY_RATE = 0.01
#: How far, in standard deviations, runs and serial correlation may be from those of random strings.
MOST_DEVIATION = 3.3

_SPANS = "array<struct<start:bigint,kind:int,stop:bigint,hit:string>>"


def _spans(text: Column, pattern: str, kind: int, keep_group: int = 0, least: int = 0) -> Column:
    """The leftmost non-overlapping matches with their places, without those whose group is too short."""
    found = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(keep_group)).alias("part"),
    )

    def step(done: Column, match: Column) -> Column:
        start = done["at"] + F.length(match["gap"])
        stop = start + F.length(match["hit"])
        span = F.struct(
            start.alias("start"), F.lit(kind).alias("kind"), stop.alias("stop"), match["hit"].alias("hit")
        )
        kept = F.when(F.length(match["part"]) >= least, F.array(span)).otherwise(F.array().cast(_SPANS))
        return F.struct(stop.alias("at"), F.concat(done["spans"], kept).alias("spans"))

    start = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(_SPANS).alias("spans"))
    walked = F.aggregate(F.filter(found, lambda m: m["hit"].isNotNull()), start, step, lambda d: d["spans"])
    return F.when(text.rlike(pattern), walked).otherwise(F.array().cast(_SPANS))


def _normal_cdf(z: Column) -> Column:
    return 1 / (1 + F.exp(-(1.5976 * z + 0.070566 * z * z * z)))


def _tested(span: Column) -> Column:
    """The span with p, the chance that ordinary text is spread so evenly, or 1 if not random at all."""
    whole = span["hit"]

    def battery(alphabet: str, excess: float) -> Column:
        size = len(alphabet)
        hit = F.regexp_replace(F.translate(whole, "-_", "+/"), "=+$", "")
        n = F.length(hit).cast("double")
        chars = F.split(hit, "")
        squares = F.aggregate(
            F.array_distinct(chars),
            F.lit(0.0),
            lambda total, c: total + F.pow(F.length(hit) - F.length(F.replace(hit, c, F.lit(""))), F.lit(2)),
        )
        spread = size * squares / n - n
        ordinary = size - 1 + n * excess
        p = _normal_cdf((spread - ordinary) / F.sqrt(2 * (ordinary + n * excess)))

        ranks = F.transform(chars, lambda c: F.instr(F.lit(alphabet), c) - (size + 1) / 2)
        pairs = F.zip_with(F.slice(ranks, 1, F.size(ranks) - 1), F.slice(ranks, 2, F.size(ranks) - 1),
                           lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        changes = F.size(F.filter(pairs, lambda x: (x["a"] > 0) != (x["b"] > 0)))
        high = F.size(F.filter(ranks, lambda r: r > 0)).cast("double")
        expected = 2 * high * (n - high) / n
        runs = (changes - expected) / F.sqrt(F.greatest(expected * (expected - 1) / (n - 1), F.lit(0.25)))
        products = F.aggregate(pairs, F.lit(0.0), lambda total, x: total + x["a"] * x["b"])
        serial = products / ((size * size - 1) / 12) / F.sqrt(n - 1)
        random = (F.abs(runs) <= MOST_DEVIATION) & (F.abs(serial) <= MOST_DEVIATION)
        return F.when((n >= 16) & random, p).otherwise(1.0)

    p = F.lit(None).cast("double")
    for shape, alphabet, excess in reversed(ENCODINGS):
        p = F.when(whole.rlike(shape), battery(alphabet, excess)).otherwise(p)
    return F.struct(p.alias("p"), span.alias("span"))


def _discoveries(ordered: Column) -> Column:
    """Benjamini-Hochberg: of tested spans in order, those up to the last p below its rank's share of the rate."""
    passing = F.transform(
        ordered, lambda t, i: F.when(t["p"] <= FALSE_DISCOVERY_RATE * (i + 1) / F.size(ordered), i + 1).otherwise(0)
    )
    taken = F.slice(ordered, 1, F.coalesce(F.array_max(passing), F.lit(0)))
    return F.transform(taken, lambda t: t["span"])


def _listed(spans: Column) -> Column:
    names = F.array(F.lit("assign"), F.lit("access"), F.lit("hex"), F.lit("random"))
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["stop"])),
        ",",
    )


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, n_assign, n_access, n_hex, n_random, base_spans, spans.

    A span is ``kind:start:end`` in characters, end exclusive; spans are ordered by start, then kind,
    and joined by commas. base_spans has those of the three patterns, spans also the random strings
    that overlap none of them. Null and empty texts hold nothing; ids pass through as they are. An
    empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    found = docs.select(
        F.col(id_col),
        _spans(text, ASSIGNMENT, 0, keep_group=2, least=6).alias("_assign"),
        _spans(text, ACCESS_KEY, 1).alias("_access"),
        _spans(text, HEX_RUN, 2).alias("_hex"),
        _spans(text, KEY_LIKE, 3).alias("_long"),
    )
    found = found.withColumn("_base", F.concat("_assign", "_access", "_hex"))
    apart = F.filter(
        "_long",
        lambda s: ~F.exists("_base", lambda b: (b["start"] < s["stop"]) & (s["start"] < b["stop"])),
    )
    # A column of its own, so that the tests run once for each string.
    found = found.withColumn("_tested", F.array_sort(F.transform(apart, _tested)))
    found = found.withColumn("_random", _discoveries(F.col("_tested")))
    return found.select(
        id_col,
        *(F.size(f"_{kind}").cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex", "random")),
        _listed(F.col("_base")).alias("base_spans"),
        _listed(F.concat("_base", "_random")).alias("spans"),
    )
