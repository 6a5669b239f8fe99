"""Finding personal data in text: exact formats first, then what stands in the same places.

E-mail addresses, IP addresses, card numbers and phone numbers of a known format
are the seeds.  The words before a seed are a lexical pattern.  Patterns and
the identifiers that they lead to form a graph, which Spark scores in rounds: a
pattern is as good as the share of its identifiers that are known, and an
identifier as likely as its patterns are good.  Good patterns then reveal
identifiers whose format nobody described.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.llm import rows

# Each pattern says where a match may begin: after a character that can't belong
# to it, or where the last match ended.  That changes no match and keeps the search
# linear in long runs.  Possessive repeats (++) keep it from recursing.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: Anything with a digit or an at sign may be an identifier.
CANDIDATE = r"(?<![A-Za-z0-9@._%+-])[A-Za-z._%+-]*+[0-9@][A-Za-z0-9@._%+-]*+"

KINDS = ("email", "ip", "card", "phone")
#: Rounds of scoring; score from which a pattern is trusted; different known identifiers that it needs.
ROUNDS, TRUSTED, LEAST_SEEDS = 3, 0.8, 4

_MARK, _OTHER_MARK = "", ""  # private-use characters, which no pattern contains
_CHUNK = 64


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Evaluate value once and use it often."""
    return F.transform(F.array(value), use)[0]


def _starts(lengths: Column, nth: Callable[[Callable[[Column], Column]], Column]) -> Column:
    """Running sums of lengths, handed to `nth` as a function of the index.

    Sums are kept for each chunk only, so that long arrays take linear time.
    """
    add = lambda a, b: a + b
    chunk = lambda c, n: F.aggregate(F.slice(lengths, c * _CHUNK + 1, n), F.lit(0), add)
    chunks = F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / _CHUNK).cast("int")), lambda c: chunk(c, F.lit(_CHUNK)))
    sums = F.aggregate(chunks, F.array(F.lit(0)), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))
    return let(sums, lambda s: nth(lambda i: F.get(s, F.floor(i / _CHUNK).cast("int")) + chunk(F.floor(i / _CHUNK).cast("int"), i % _CHUNK)))


def matches(text: Column, pattern: str) -> Column:
    """Leftmost matches that don't overlap: array of (start, end, value, before), in code points.

    `before` is up to 80 characters of text between the last match and this one.
    """
    parts = F.split(F.regexp_replace(F.translate(text, _MARK, _OTHER_MARK), F.lit(pattern), F.lit(f"{_MARK}$0{_MARK}")), _MARK)
    found = lambda p: let(F.transform(p, lambda x: F.length(x)), lambda lengths: _starts(lengths, lambda start: F.transform(
        F.sequence(F.lit(1), F.size(p) - 2, F.lit(2)),
        lambda i: let(start(i), lambda s: F.struct(s.alias("start"), (s + F.length(F.get(p, i))).alias("end"), F.get(p, i).alias("value"),
                                                   F.right(F.get(p, i - 1), F.lit(80)).alias("before"))))))
    none = F.expr("cast(array() as array<struct<start:int,end:int,value:string,before:string>>)")
    return let(parts, lambda p: F.when(F.size(p) > 2, found(p)).otherwise(none))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn check."""
    value = lambda i: F.substr(digits, F.length(digits) - i, F.lit(1)).cast("int")
    doubled = lambda v: F.when(v > 4, 2 * v - 9).otherwise(2 * v)
    total = F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0),
                        lambda n, i: n + F.when(i % 2 == 1, doubled(value(i))).otherwise(value(i)))
    return total % 10 == 0


def known_formats(text: Column) -> dict[str, Column]:
    """Spans of each kind with a known format; a match that fails its check is dropped."""
    between = lambda n, low, high: (n >= low) & (n <= high)
    low_part = lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3
    return {
        "email": matches(text, EMAIL),
        "ip": F.filter(matches(text, IP), lambda m: F.forall(F.split(m["value"], r"\."), lambda p: low_part(p) & (F.right(p, F.lit(3)).cast("int") <= 255))),
        "card": F.filter(matches(text, CARD), lambda m: let(_digits(m["value"]), lambda d: F.when(between(F.length(d), 13, 19), _luhn(d)).otherwise(False))),
        "phone": F.filter(matches(text, PHONE), lambda m: between(F.length(_digits(m["value"])), 9, 15)),
    }


def _pattern(before: Column) -> Column:
    """The last two words before an identifier, lower case; null if there aren't two."""
    words = F.regexp_extract(F.lower(before), r"(\S{1,30}\s+\S{1,30})\s*$", 1)
    return F.when(words != "", F.regexp_replace(words, r"\s+", " "))


def trusted_patterns(mentions: DataFrame) -> DataFrame:
    """(pattern, kind) of the lexical patterns that lead to one kind of identifier.

    mentions are (pattern, value, kind), kind null where the format is unknown.
    Each distinct value counts once for a pattern, however often it is copied.
    """
    edges = rows.stored(mentions.where("pattern is not null").groupBy("pattern", "value").agg(F.min("kind").alias("kind")), "pattern-edges")
    support = (edges.where("kind is not null").groupBy("pattern", "kind").agg(F.count("*").alias("seeds")).where(F.col("seeds") >= LEAST_SEEDS))
    edges = rows.stored(edges.join(support.select("pattern").distinct(), "pattern", "left_semi"), "pattern-edges")
    support = rows.stored(support, "pattern-support")
    guessed = None
    for _ in range(ROUNDS):
        known = edges.where("kind is not null").select("pattern", "kind", F.lit(1.0).alias("score"))
        if guessed is not None:
            unknown = edges.where("kind is null").drop("kind").join(guessed, "value").select("pattern", "kind", "score")
            known = known.union(unknown)
        size = edges.groupBy("pattern").agg(F.count("*").alias("size"))
        scored = (known.groupBy("pattern", "kind").agg(F.sum("score").alias("sum")).join(size, "pattern").join(support, ["pattern", "kind"])
                  .select("pattern", "kind", (F.col("sum") / F.col("size")).alias("score")))
        scored = rows.stored(scored, "pattern-scores")
        miss = F.sum(F.log(F.greatest(1 - F.col("score"), F.lit(1e-9))))
        guessed = (edges.where("kind is null").drop("kind").join(scored.where("score >= 0.5"), "pattern")
                   .groupBy("value", "kind").agg((1 - F.exp(miss)).alias("score")))
    return scored.where(F.col("score") >= TRUSTED).groupBy("pattern").agg(F.max_by("kind", "score").alias("kind"))


def find(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per row of docs: its id, `known` and `found`.

    Both are arrays of (kind, start, end); kind is the place in KINDS, offsets
    are code points and the end is exclusive.  `known` has the spans of known
    formats, `found` those that context revealed, which overlap none of them.
    Null and empty texts have none.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    base = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("id"),
                       *[c.alias(kind) for kind, c in known_formats(text).items()], matches(text, CANDIDATE).alias("others"))
    tag = lambda k: lambda m: F.struct(F.lit(k).alias("kind"), m["start"].alias("start"), m["end"].alias("end"),
                                       m["value"].alias("value"), _pattern(m["before"]).alias("pattern"))
    tagged = F.flatten(F.array(*[F.transform(kind, tag(k)) for k, kind in enumerate(KINDS)]))
    base = rows.stored(base.select("row", "id", tagged.alias("known"), "others"), "identifiers")

    trim = lambda m: F.struct(m["start"].alias("start"), (m["start"] + F.length(F.rtrim(m["value"], F.lit(".%+-_")))).alias("end"),
                              F.rtrim(m["value"], F.lit(".%+-_")).alias("value"), _pattern(m["before"]).alias("pattern"))
    free = lambda m: ~F.exists("known", lambda k: (k["start"] < m["end"]) & (m["start"] < k["end"]))
    others = rows.stored(base.where(F.size("others") > 0).select("row", F.explode(F.filter(F.transform("others", trim), free)).alias("m"))
                         .select("row", "m.*").where("pattern is not null"), "candidates")
    seeds = base.select(F.explode("known").alias("m")).select("m.pattern", "m.value", "m.kind")
    trusted = trusted_patterns(seeds.unionByName(others.select("pattern", "value", F.lit(None).cast("int").alias("kind"))))
    found = others.join(trusted, "pattern").groupBy("row").agg(F.collect_list(F.struct("kind", "start", "end")).alias("found"))
    return base.join(found, "row", "left").select(
        F.col("id").alias(id_column), F.transform("known", lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end"))).alias("known"),
        F.coalesce("found", F.array()).alias("found"))


def document_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its personal data: numbers of known formats by kind, and all spans."""
    found = find(rows.read_table(spark, folder, "documents"))
    name = lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))
    text = lambda spans: F.array_join(F.transform(F.sort_array(spans), name), ",")
    count = lambda k: F.size(F.filter("known", lambda s: s["kind"] == k)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{kind}") for k, kind in enumerate(KINDS)],
                        F.sha2(text(F.col("known")), 256).alias("base_sha256"), text(F.concat("known", "found")).alias("spans"),
                        F.size("found").cast("long").alias("n_by_context"))
