"""Document fingerprints that add up: a homomorphic hash of a text's paragraphs.

Each paragraph (line) is hashed to a vector of 64 small numbers, and a text's fingerprint is the
sum of its paragraphs' vectors, each lane modulo 2**24. So the order of paragraphs does not matter,
and one can be put in or taken out by adding or subtracting its vector. Texts with the same
paragraphs have equal fingerprints; different ones practically never do.

The lanes are drawn from -128 to 127, so the squared length of a difference estimates how many
paragraphs two texts do not share. :func:`likeness` turns that into a number from 0 to 1.

Only DataFrame functions are used. Null texts count as empty; an empty text is one empty
paragraph."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LANES = 64
MODULUS = 1 << 24


def paragraph_vector(paragraph: Column) -> Column:
    """The lanes of one paragraph, each from -128 to 127."""
    digest = F.md5(paragraph)
    words = F.array(*(F.xxhash64(digest, F.lit(i)) for i in range(LANES // 8)))
    byte = lambda word, i: F.shiftright(word, 8 * i).bitwiseAND(F.lit(255)) - F.lit(128)
    return F.flatten(F.transform(words, lambda w: F.array(*(byte(w, i) for i in range(8)))))


def add(a: Column, b: Column) -> Column:
    """The fingerprint of two texts' paragraphs together."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x + y, F.lit(MODULUS)))


def remove(a: Column, b: Column) -> Column:
    """The fingerprint ``a`` without the paragraphs of ``b``."""
    return F.zip_with(a, b, lambda x, y: F.pmod(x - y, F.lit(MODULUS)))


def fingerprint(text: Column) -> Column:
    """A text's lanes, each from 0 to ``MODULUS - 1``."""
    vectors = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), paragraph_vector)
    total = F.aggregate(vectors, F.array_repeat(F.lit(0).cast("long"), LANES), lambda t, v: F.zip_with(t, v, lambda x, y: x + y))
    return F.transform(total, lambda x: F.pmod(x, F.lit(MODULUS)))


def as_text(lanes: Column) -> Column:
    """Six hexadecimal digits a lane."""
    return F.array_join(F.transform(lanes, lambda x: F.lower(F.lpad(F.hex(x), 6, "0"))), "")


def likeness(a: Column, b: Column) -> Column:
    """About the share of paragraphs that two texts have in common: 1 for equal fingerprints,
    around 0 for texts that share none."""
    signed = lambda x: F.when(x >= MODULUS // 2, x - MODULUS).otherwise(x).cast("double")
    dot = lambda x, y: F.aggregate(F.zip_with(x, y, lambda p, q: signed(p) * signed(q)), F.lit(0.0), lambda s, v: s + v)
    norms = dot(a, a) + dot(b, b)
    return F.when(a == b, 1.0).when(norms == 0, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), 2 * dot(a, b) / norms)))


def with_next(docs: DataFrame, columns: list[str], *, key: str = "doc_id", ranges: int | None = None) -> DataFrame:
    """``docs`` with ``next_<column>`` of the row that follows in descending ``key``; the last row
    is followed by the first. Rows with equal keys follow each other in the order of ``columns``;
    null keys come last. Columns of that name that ``docs`` already has are replaced.

    The keys are cut into ranges of about equal size, each sorted by itself. The first row of a
    range also goes to the range before, where it only serves as the next row."""
    if ranges is None:
        ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    heads = (
        docs.select(key).where(F.col(key).isNotNull()).repartitionByRange(ranges, F.desc(key))
        .groupBy(F.spark_partition_id()).agg(F.max(key).alias("head")).select("head")
    )
    heads = sorted((r["head"] for r in heads.collect()), reverse=True)
    bounds = F.array(*map(F.lit, heads)) if heads else F.array().cast("array<long>")
    # The last range whose head is not below the key, by binary search; null keys go there too.
    steps = F.array(*(F.lit(1 << i) for i in reversed(range(max(1, len(heads)).bit_length()))))
    reaches = lambda at: F.coalesce(F.get(bounds, at) >= F.col("row")[key], F.get(bounds, at).isNotNull())
    last = max(0, len(heads) - 1)
    range_of = F.aggregate(steps, F.lit(0), lambda at, step: F.when(reaches(at + step), at + step).otherwise(at))
    before = F.when(F.col("range") == 0, last).otherwise(F.col("range") - 1)
    is_head = F.coalesce(F.get(bounds, F.col("range")) == F.col("row")[key], F.lit(not heads))
    placed = docs.select(F.struct("*").alias("row")).withColumn("range", range_of).withColumn(
        "place", F.explode(F.when(is_head, F.array(
            F.struct(F.col("range").alias("range"), F.lit(False).alias("lent")),
            F.struct(before.alias("range"), F.lit(True).alias("lent")),
        )).otherwise(F.array(F.struct(F.col("range").alias("range"), F.lit(False).alias("lent")))))
    )
    order = Window.partitionBy("place.range").orderBy("place.lent", F.col("row")[key].desc_nulls_last(), *(F.col("row")[c] for c in columns))
    after = {f"next_{c}": F.lead(F.col("row")[c]).over(order).alias(f"next_{c}") for c in columns}
    found = placed.select("row", "place", F.struct(*after.values()).alias("after")).where("not place.lent")
    return found.select(*(F.col("row")[c].alias(c) for c in docs.columns if c not in after), "after.*")


def edited_likeness(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """How fingerprints react to a change of half the text, for every row of ``docs``.

    The edited text is the document's own with its last half replaced by as much of the start of
    the next document's (descending ``doc_id``, round in a circle). Returns ``doc_id, n_chars,
    edited (text), lanes, edited_lanes, near_edited, near_next``."""
    own = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    pairs = with_next(own.withColumn("lanes", fingerprint(F.col("text"))), ["text", "lanes"], key="doc_id")
    half = F.floor(F.char_length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.char_length("text") - half), F.substring("next_text", F.lit(1), half))
    return (
        pairs.withColumn("edited", edited).withColumn("edited_lanes", fingerprint(F.col("edited")))
        .select(
            "doc_id", F.char_length("text").cast("long").alias("n_chars"), "edited", "lanes", "edited_lanes",
            likeness(F.col("lanes"), F.col("edited_lanes")).alias("near_edited"),
            likeness(F.col("lanes"), F.col("next_lanes")).alias("near_next"),
        )
    )
