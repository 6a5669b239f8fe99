"""Fill-in-the-middle: move a part of a text to its end, so that a model learns to fill gaps.

A text is cut at two random places into prefix, middle and suffix.  The cut is
one match of a pattern made for the row: possessive counted quantifiers take
exactly so many code points for the prefix and the middle, and never give any
back, so the match is linear in the text.  The places come from a hash of the
document's id, so every run gives the same result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesforge.llm import rows

#: Code points counted as one match; only what is left over is counted one by one.
COUNTED_TOGETHER = 1000


@dataclass(frozen=True)
class Sentinels:
    """What stands before each part; no sentinel may begin as another one ends."""

    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __iter__(self):
        return iter((self.prefix, self.suffix, self.middle))


def code_points(text: Column) -> Column:
    """Number of code points in a text."""
    together = f"(?s).{{{COUNTED_TOGETHER}}}+"
    rest = F.regexp_extract(text, f"^(?s)(?:.{{{COUNTED_TOGETHER}}}+)*+(.*+)", 1)
    return (F.regexp_count(text, F.lit(together)).cast("long") * COUNTED_TOGETHER + F.regexp_count(rest, F.lit("(?s).")))


def draws(id_column: Column, seed: int) -> list[Column]:
    """Four random unsigned 32-bit numbers that depend on the id and the seed only; a null id counts as empty."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id_column.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def _quoted(text: str) -> str:
    """As a literal part of a replacement."""
    return text.replace("\\", "\\\\").replace("$", "\\$")


def restored(output: Column, form: Column, sentinels: Sentinels = Sentinels()) -> Column:
    """The original text, from a transformed one and its form."""
    p, s, m = (f"\\Q{x}\\E" for x in sentinels)
    return (F.when(form == "psm", F.regexp_replace(output, f"^(?s){p}(.*?){s}(.*?){m}(.*+)", "$1$3$2"))
            .when(form == "spm", F.regexp_replace(output, f"^(?s){s}(.*?){p}(.*?){m}(.*+)", "$2$3$1"))
            .otherwise(output))


def fill_in_middle(docs: DataFrame, plain_percent: int = 10, spm_percent: int = 20, seed: int = 1, sentinels: Sentinels = Sentinels(),
                   id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, n (code points), form, prefix_chars, middle_chars and output.

    The form is `psm` (prefix, suffix, middle), `spm` (suffix, prefix, middle;
    `spm_percent` of the transformed texts) or `plain`: left as it is, for
    `plain_percent` of the texts, and for all that are empty or hold a
    sentinel.  Plain texts have null in prefix_chars and middle_chars.  A null
    text counts as empty.  Repeated rows give the same result each.
    """
    h1, h2, h3, h4 = draws(F.col("id"), seed)
    texts = docs.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    cut = texts.select("id", "text", code_points(F.col("text")).alias("n")).select(
        "id", "text", "n", F.least(h1 % (F.col("n") + 1), h2 % (F.col("n") + 1)).alias("a"), F.greatest(h1 % (F.col("n") + 1), h2 % (F.col("n") + 1)).alias("b"),
        F.when((F.col("n") == 0) | F.greatest(*[F.contains("text", F.lit(x)) for x in sentinels]) | (h3 % 100 >= 100 - plain_percent), "plain")
        .when(h4 % 100 < spm_percent, "spm").otherwise("psm").alias("form"))
    parts = F.format_string("^(?s)(.{%d}+)(.{%d}+)(.*+)", F.col("a"), F.col("b") - F.col("a"))
    p, s, m = map(_quoted, sentinels)
    order = F.when(F.col("form") == "psm", F.lit(f"{p}$1{s}$3{m}$2")).otherwise(F.lit(f"{s}$3{p}$1{m}$2"))
    moved = F.col("form") != "plain"
    return cut.select(
        F.col("id").alias(id_column), "n", "form", F.when(moved, F.col("a")).alias("prefix_chars"), F.when(moved, F.col("b") - F.col("a")).alias("middle_chars"),
        F.when(moved, F.regexp_replace("text", parts, order)).otherwise(F.col("text")).alias("output"))


def infilled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's form and cuts, with digests of the transformed text and of the text restored from it."""
    found = fill_in_middle(rows.read_table(spark, folder, "documents"))
    return found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                        F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
