"""Keep one copy of each line across all documents, near copies included.

A line is the set of its character shingles: every run of nine characters, or the
whole line if it is shorter. Its MinHash signature comes from one hash of each
shingle: the least in each of several orders, a few of which make a band. Lines that
share a band are compared on their whole sets, and those from a similarity of 0.8 on
are joined to components, of which the earliest line stays.

Everything is a DataFrame expression; line texts never leave their document except
for candidates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from worklens.llm.components import linked_components
from worklens.llm.tables import saved

#: Bands of a line and least hashes in each. Two lines with similarity 0.8 share a band with probability 0.998.
BANDS, VALUES = 9, 3
#: Characters in a shingle, and bytes of a character in UTF-32, where each has its place without a search.
SHINGLE, CHARACTER = 9, 4
#: Shingles hashed in one row before the rows of a line are put together.
TOGETHER = 8
#: Members of a bucket up to which all its pairs are compared.
DIRECT = 16
#: Each point puts all hashes in another order: that of their exclusive or with it.
_POINTS = [-(2**63) + k * (2**64 // (BANDS * VALUES)) for k in range(BANDS * VALUES)]


def shingle_hashes(line: Column | str) -> Column:
    """Sorted hashes of the distinct shingles of a line."""
    width = SHINGLE * CHARACTER

    def hashes(text):
        starts = F.sequence(F.lit(1), F.greatest(F.length(text) - width + 1, F.lit(1)), F.lit(CHARACTER))
        return F.transform(starts, lambda start: F.xxhash64(F.substring(text, start, F.lit(width))))

    # As an element of an array the encoded line is made once, not for each shingle.
    return F.sort_array(F.array_distinct(F.get(F.transform(F.array(F.encode(line, "UTF-32")), hashes), F.lit(0))))


def line_bands(lines: DataFrame) -> DataFrame:
    """``id``, ``copies`` and the keys of its ``bands`` for each distinct line in ``lines`` (id, line).

    Shingles are rows here, a few in each, so that they are hashed in compiled code. In
    UTF-16 a shingle takes half the bytes; equal shingles are equal in either form.
    """
    width, unit = SHINGLE * 2, 2
    coded = lines.select("id", F.encode("line", "UTF-16BE").alias("coded"))
    coded = coded.withColumn("last", F.greatest(F.length("coded") - width + 1, F.lit(1)))
    rows = coded.select("*", F.explode(F.sequence(F.lit(1), F.col("last"), F.lit(TOGETHER * unit))).alias("start"))
    starts = [F.least(F.col("start") + k * unit, F.col("last")) for k in range(TOGETHER)]
    names = [f"hash{k}" for k in range(TOGETHER)]
    hashes = [F.xxhash64(F.substring(F.col("coded"), start, F.lit(width))).alias(name) for name, start in zip(names, starts, strict=True)]
    least = [F.min(F.least(*(F.col(name).bitwiseXOR(F.lit(point)) for name in names))).alias(f"least{k}") for k, point in enumerate(_POINTS)]
    found = rows.select("id", (F.col("start") == 1).cast("bigint").alias("begins"), *hashes).groupBy("id").agg(F.sum("begins").alias("copies"), *least)
    keys = [F.xxhash64(F.lit(band), *(f"least{band * VALUES + k}" for k in range(VALUES))) for band in range(BANDS)]
    return found.select("id", "copies", F.array(*keys).alias("bands"))


def line_decisions(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Places of the lines to remove: ``doc_id``, ``version`` (hash of the text) and ``places``, from 0."""
    lines = (
        docs.select("doc_id", F.xxhash64("text").alias("version"), F.posexplode(F.split("text", "\n")).alias("place", "line"))
        .where(F.col("line").rlike(r"\S"))
        .select("doc_id", "version", "place", "line", F.xxhash64("line").alias("id"))
    )
    distinct = saved(line_bands(lines.select("id", "line")), "lines")
    lines = saved(lines.drop("line"), "lines")

    members = distinct.select(F.explode("bands").alias("bucket"), "id")
    members = members.withColumn("members", F.count("*").over(Window.partitionBy("bucket"))).where("members > 1")
    members = saved(members.select("bucket", "id", F.lit(1).alias("size")), "lines")

    where = F.struct("doc_id", "version", "place")
    wanted = saved(lines.join(members.select("id").distinct(), "id").groupBy("id").agg(F.min(where).alias("first")).select("id", "first.*"), "lines")
    texts = docs.select("doc_id", F.xxhash64("text").alias("version"), F.split("text", "\n").alias("lines"))
    places = wanted.groupBy("doc_id", "version").agg(F.collect_list(F.struct("place", "id")).alias("found"))
    found = texts.join(places, ["doc_id", "version"]).select("lines", F.explode("found").alias("at"))
    sets = found.select("at.id", F.get("lines", F.col("at.place")).alias("items")).dropDuplicates(["id"])
    parts = linked_components(members, saved(sets, "lines"), percent, shingle_hashes, direct=DIRECT)

    repeated = distinct.select("id", "copies").join(parts, "id", "left").where("copies > 1 OR component IS NOT NULL")
    repeated = saved(repeated.select("id", F.coalesce("component", "id").alias("part")), "lines")
    copies = saved(lines.join(repeated, "id").select("part", where.alias("at")), "lines")
    kept = saved(copies.groupBy("part").agg(F.min("at").alias("kept")), "lines")
    gone = copies.join(kept, "part").where("at != kept").select("at.*")
    return saved(gone.groupBy("doc_id", "version").agg(F.collect_set("place").alias("places")), "lines")


def remove_repeated_lines(docs: DataFrame, percent: int = 80, carried: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` (doc_id, text) with one line kept of each component, and ``n_lines`` and ``n_removed``.

    The line of the smallest ``doc_id`` stays, then the first in its text. Lines
    without a visible character are left alone, and null texts stay null with no
    lines. Rows equal in id and text get equal results, and a row without an id keeps its
    text. Of the other columns those named in ``carried`` are returned too, the rest is not read.
    """

    removed = line_decisions(docs.where("doc_id IS NOT NULL AND text IS NOT NULL"), percent)
    rows = docs.select("doc_id", "text", *carried, F.xxhash64("text").alias("version")).join(removed, ["doc_id", "version"], "left")
    rows = rows.withColumn("lines", F.split("text", "\n"))
    every = F.sequence(F.lit(0), F.size("lines") - 1)
    left = F.transform(F.array_except(every, F.col("places")), lambda k: F.get("lines", k))
    return rows.select(
        "doc_id",
        *carried,
        F.when(F.col("places").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
        F.when(F.col("text").isNull(), 0).otherwise(F.size("lines")).cast("bigint").alias("n_lines"),
        F.when(F.col("places").isNull(), 0).otherwise(F.size("places")).cast("bigint").alias("n_removed"),
    )
