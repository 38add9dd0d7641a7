"""Mixing sources to target weights with a low-discrepancy schedule.

Each source's documents are put in a shuffled order and cut into blocks of equally many
words. The mix is a sequence of slots, one block each. Slot ``n`` looks at the n-th van
der Corput point, whose place among the sources' cumulative weights names the source, so
every stretch of the sequence holds the sources close to their weights. A source's slots,
ranked in sequence order, take its blocks in order and start again when they run out.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.storage import stored, with_row_numbers

WORD = r"[^\x20\x09-\x0D]+"

# Rows are ranked inside this many cells of a source, and cells are added up afterwards,
# so no task has to hold a whole source.
CELLS = 4096


@dataclass(frozen=True)
class MixPlan:
    """Weights go to the sources in code point order, null last, and repeat."""

    weights: Sequence[int] = (5, 2, 1)
    most_repeats: int = 3
    block_words: int = 256
    seed: int = 17


def source_targets(sizes: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """Per source its size, weight and target in words: ``source, source_no, source_size, target``.

    The sources share the words of all documents by weight. A target stops at
    ``most_repeats`` times its source's size and the excess is shared by weight among the
    others until none is above. In closed form: with the sources in the order in which
    they reach their limit, the common level is that of the first source that does not.
    The table has one row per source; its windows run in one task.
    """
    weights = F.array(*[F.lit(float(w)) for w in plan.weights])
    named = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("weight", F.element_at(weights, (F.col("source_no") - 1) % len(plan.weights) + 1))
        .withColumn("most", (F.col("source_size") * plan.most_repeats).cast("double"))
    )
    everyone = Window.partitionBy()
    filled = Window.orderBy(F.col("most") / F.col("weight"), "source_no").rowsBetween(Window.unboundedPreceding, -1)
    level = (F.sum("source_size").over(everyone) - F.coalesce(F.sum("most").over(filled), F.lit(0.0))) / (
        F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    )
    levels = named.withColumn("level", level).withColumn("open", F.col("most") / F.col("weight") >= F.col("level"))
    common = F.min(F.when(F.col("open"), F.struct(F.col("most") / F.col("weight"), "source_no", "level"))).over(everyone)["level"]
    target = F.least("most", F.col("weight") * F.coalesce(common, F.lit(0.0)))
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def _running_total(df: DataFrame, cell: Column, order: Sequence[str], value: Column, out: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the same source, cell by cell."""
    df = df.withColumn("cell", cell)
    cells = df.groupBy("source_no", "cell").agg(F.sum(value).alias("in_cell"))
    before = Window.partitionBy("source_no").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.select("source_no", "cell", F.coalesce(F.sum("in_cell").over(before), F.lit(0)).alias("cells_before"))
    inside = Window.partitionBy("source_no", "cell").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("local", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    joined = local.join(cells, ["source_no", "cell"])
    return joined.withColumn(out, (F.col("cells_before") + F.col("local")).cast("long")).drop("cell", "local", "cells_before")


def slot_schedule(targets: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The mix as slots: ``position, source_no, block, pass, limit``.

    ``position`` orders the slots. ``limit`` is the number of words to take from the
    block; it is below the block's length only where a source reaches its target. The
    cumulative weights are whole numbers of slots and the points are those of a power of
    two, so each source gets exactly the slots that its target needs.
    """
    block = F.lit(plan.block_words)
    words = F.round("target").cast("long")
    sized = targets.where("source_size > 0 and round(target) > 0").withColumn("words", words)
    per_pass = F.ceil(F.col("source_size") / block)
    slots = F.floor(F.col("words") / F.col("source_size")) * per_pass + F.ceil((F.col("words") % F.col("source_size")) / block)
    before = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, -1)
    shares = (
        sized.withColumns({"per_pass": per_pass, "slots": slots})
        .withColumn("first", F.coalesce(F.sum("slots").over(before), F.lit(0)))
        .withColumn("bits", F.greatest(F.lit(1), F.length(F.bin(F.sum("slots").over(Window.partitionBy()) - 1))))
    )
    pieces = shares.withColumn("piece", F.explode(F.expr(f"sequence(0L, (slots - 1) div {CELLS})"))).repartition("source_no", "piece")
    points = pieces.withColumn(
        "point", F.explode(F.expr(f"sequence(first + piece * {CELLS}, first + least(slots, (piece + 1) * {CELLS}) - 1)"))
    )
    # The point of index n is n with its binary digits reversed, and so is the index of a point.
    position = F.conv(F.reverse(F.expr("lpad(bin(point), bits, '0')")), 2, 10).cast("long")
    placed = points.withColumn("position", position).select("source_no", "source_size", "words", "per_pass", "bits", "position")
    cell = F.floor(F.col("position") * CELLS / F.expr("shiftleft(1L, bits)"))
    ranked = _running_total(placed, cell, ["position"], F.lit(1), "rank")
    number, lap = F.expr("rank % per_pass"), F.expr("rank div per_pass")
    left = F.col("words") - lap * F.col("source_size") - number * block
    return ranked.select("position", "source_no", number.alias("block"), lap.alias("pass"), F.least(left, block).alias("limit"))


def word_blocks(sizes: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """The shuffled documents of each source cut into blocks of equally many words.

    One row per document and block it reaches into: ``row, source_no, block, at, words``,
    where ``at`` is the piece's place inside the block.
    """
    order = F.xxhash64("doc_id", "size", F.lit(plan.seed))
    shuffled = sizes.where("size > 0").withColumn("order", order)
    laid = _running_total(shuffled, F.pmod("order", F.lit(CELLS)), ["order", "doc_id", "size", "row"], F.col("size"), "start")
    n = plan.block_words
    cut = laid.withColumn("block", F.explode(F.expr(f"sequence(start div {n}, (start + size - 1) div {n})")))
    at = F.greatest("start", F.col("block") * n)
    end = F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * n)
    return cut.select("row", "source_no", "block", (at - F.col("block") * n).alias("at"), (end - at).alias("words"))


def document_sizes(docs: DataFrame) -> DataFrame:
    """Words per row of ``row, doc_id, source, text``, written once: ``row, doc_id, source, size``; a null text has none."""
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return stored(docs.select("row", "doc_id", "source", size.alias("size")), "sizes")


def mix_sources(docs: DataFrame, plan: MixPlan = MixPlan()) -> DataFrame:
    """How many words the mix takes of each document.

    Returns one row per row of ``docs``: ``row, doc_id, size, source_size, target, taken``.
    Each source's taken words add up to its target, rounded, and no document gives more
    than ``most_repeats`` times its size. Documents without words give none, a null source
    is a source like any other, and repeated rows are documents of their own. The order is
    a hash of the documents, so reruns agree. Other columns are not read.
    """
    return _mix_rows(docs.select("doc_id", "source", "text", F.monotonically_increasing_id().alias("row")), plan)


def _mix_rows(rows: DataFrame, plan: MixPlan) -> DataFrame:
    """`mix_sources` for rows that have their number in ``row``."""
    sizes = document_sizes(rows)
    targets = stored(source_targets(sizes, plan), "targets")
    numbered = sizes.join(targets.withColumnRenamed("source", "named"), F.col("source").eqNullSafe(F.col("named"))).drop("named")
    blocks = word_blocks(numbered.select("row", "doc_id", "size", "source_no"), plan)
    given = F.greatest(F.lit(0), F.least(F.col("at") + F.col("words"), F.col("limit")) - F.col("at"))
    taken = blocks.join(slot_schedule(targets, plan), ["source_no", "block"]).groupBy("row").agg(F.sum(given).alias("taken"))
    result = numbered.join(taken, "row", "left")
    return result.select("row", "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, plan: MixPlan = MixPlan(), in_files: bool = False) -> DataFrame:
    """The documents of the mix, whole: each as often as the mix takes it, with the columns of ``docs``.

    A document taken 1.4 times appears once or twice, decided by a hash of its id, so that
    sources keep their shares. ``in_files`` is as in ``with_row_numbers``.
    """
    held = with_row_numbers(docs, in_files)
    taken = _mix_rows(held.select("row", "document.doc_id", "document.source", "document.text"), plan).where("taken > 0")
    chance = F.pmod(F.xxhash64("doc_id", "row", F.lit(plan.seed)), F.lit(1 << 20)) / (1 << 20)
    copies = taken.select("row", F.floor(F.col("taken") / F.col("size") + chance).cast("int").alias("copies")).where("copies > 0")
    repeated = held.join(copies, "row").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select("document.*")
