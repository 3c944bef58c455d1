"""Mixing sources to target weights by a low-discrepancy schedule.

The documents of each source are shuffled and laid end to end in blocks of
equal size.  A golden-ratio sequence over the sources' cumulative weights
gives every slot of the mix a source, so that any stretch of the mix is close
to the target weights.  A source has as many blocks as it got slots, and its
n-th slot takes its n-th block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ridelake.llm.tables import read_documents, stored
from ridelake.operators.numbering import with_start

WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words.
SHARE = 1.5
#: A source, and so a document, is taken this many times at most.
MOST_TIMES = 2
BLOCK_WORDS = 1024

_WORD = r"[^\x20\x09-\x0D]+"
_GOLDEN = 0.6180339887498949
#: 2**20 steps of the golden ratio, less whole turns; keeps far slots precise.
_GOLDEN_FAR = 0.6077874097403510
_CELLS = 1024


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """source, source_size and target, from rows of source and size.

    Sources take the ``weights`` in turn, in code point order with NULL last.
    A target stops at twice its source's size and the excess goes to the
    others by weight.  Sorting by that limit per unit of weight puts the
    stopped sources first, so one pass finds the level of all others.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sources.select(
        "*", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).alias("weight")
    )
    limit = F.col("source_size") * MOST_TIMES
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    stopped = F.coalesce(F.sum(limit).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - stopped) / open_weight
    levels = weighted.select("*", level.alias("level"), (limit / F.col("weight")).alias("limit"))
    common = F.max(F.when(F.col("level") <= F.col("limit"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least(limit.cast("double"), common * F.col("weight")).alias("target"))


def schedule(spark: SparkSession, targets: DataFrame, slots: int) -> DataFrame:
    """slot, source and ``turn``, the slot's number among those of its source.

    Points and sources meet in cells of the unit interval, so the join is on
    equal cells whatever the number of sources.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    upto = F.sum("target").over(order) / F.sum("target").over(Window.partitionBy())
    shares = targets.filter("target > 0").select("source", upto.alias("high"))
    shares = shares.select("source", "high", F.lag("high", 1, 0.0).over(order).alias("low"), F.lead("high").over(order).alias("next"))
    shares = shares.withColumn("high", F.when(F.col("next").isNull(), F.lit(1.0)).otherwise(F.col("high")))
    cells = F.sequence(F.floor(F.col("low") * _CELLS), F.floor(F.col("high") * _CELLS))
    shares = shares.select("source", "low", "high", F.explode(cells).alias("cell"))
    point = (F.floor(F.col("slot") / 2**20) * _GOLDEN_FAR + (F.col("slot") % 2**20) * _GOLDEN) % 1
    points = spark.range(slots).withColumnRenamed("id", "slot").withColumn("point", point)
    points = points.withColumn("cell", F.floor(F.col("point") * _CELLS))
    placed = points.join(shares, "cell").filter("low <= point and point < high").select("slot", "source", F.lit(1).alias("one"))
    placed = with_start(placed, "one", F.floor(F.col("slot") / 2**16), ["slot"], ["source"], "turn")
    return placed.select("slot", "source", "turn")


def _n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(_WORD)), F.lit(0)).cast("long")


def mixed_blocks(sizes: DataFrame, block: int = BLOCK_WORDS) -> tuple[DataFrame, DataFrame]:
    """The mix of rows (row, doc_id, source, size), and the sources' targets.

    The mix has one row for each part of a document in a block: row, time (0,
    or 1 for a repeat), first (word), words and slot.  The slot orders the
    mix.  There is a slot for about every ``block`` words, and a source's
    blocks share its target evenly.  A source too small for a slot follows at
    the end as one block.
    """
    targets = stored(source_targets(sizes), "mix-targets")
    slots = int((targets.agg(F.sum("target")).first()[0] or 0) // block) + 1
    order = stored(schedule(sizes.sparkSession, targets, slots), "mix-slots")
    turns = order.groupBy(F.col("source").alias("_source")).agg(F.count(F.lit(1)).alias("turns"))
    whole = F.round("target").cast("long")
    width = F.greatest(F.ceil(whole / F.coalesce("turns", F.lit(1))), F.lit(1))
    blocks = targets.join(turns, targets["source"].eqNullSafe(turns["_source"]), "left").select(
        F.col("source").alias("_source"), "source_size", whole.alias("whole"), width.alias("width")
    )
    mark = F.xxhash64("doc_id")
    placed = with_start(sizes.filter("size > 0"), "size", F.shiftright(mark, 52), [mark, "doc_id", "row"], ["source"])
    joined = placed.join(blocks, placed["source"].eqNullSafe(blocks["_source"]))
    again = joined.select("*", F.explode(F.sequence(F.lit(0), F.lit(MOST_TIMES - 1))).alias("time"))
    begin = F.col("time") * F.col("source_size") + F.col("start")
    parts = again.select("row", "source", "time", "width", begin.alias("begin"), F.least(begin + F.col("size"), "whole").alias("end"))
    turns = F.sequence(F.floor(F.col("begin") / F.col("width")), F.floor((F.col("end") - 1) / F.col("width")))
    parts = parts.filter("begin < end").select("*", F.explode(turns).alias("turn"))
    low = F.greatest(F.col("begin"), F.col("turn") * F.col("width"))
    high = F.least(F.col("end"), (F.col("turn") + 1) * F.col("width"))
    parts = parts.select("row", "source", "time", "turn", (low - F.col("begin")).alias("first"), (high - low).alias("words"))
    order = order.select("slot", F.col("source").alias("_of"), F.col("turn").alias("_turn"))
    same = F.col("source").eqNullSafe(F.col("_of")) & (F.col("turn") == F.col("_turn"))
    slot = F.coalesce("slot", F.lit(slots) + F.col("turn"))
    return parts.join(order, same, "left").select("row", "time", "first", "words", slot.alias("slot")), targets


def _measured(docs: DataFrame, *columns: Column) -> DataFrame:
    return docs.select(*columns, "doc_id", "source", _n_words().alias("size"), F.monotonically_increasing_id().alias("row"))


def document_shares(docs: DataFrame) -> DataFrame:
    """Per document: its size in words, its source's size and target, the words the mix takes and their first slot.

    A missing or empty text has no words and is never taken.  A NULL source is
    a source of its own.  Repeated rows count one by one; other columns of
    ``docs`` are ignored.
    """
    sizes = stored(_measured(docs), "mix-sizes")
    mix, targets = mixed_blocks(sizes)
    taken = mix.groupBy("row").agg(F.sum("words").alias("taken"), F.min("slot").alias("first_slot"))
    rows = sizes.join(taken, "row", "left")
    return rows.join(targets, rows["source"].eqNullSafe(targets["source"]), "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """What the mix takes of each document."""
    return document_shares(read_documents(spark, folder))


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` as ``document``, named by a hash and a number among the rows of that hash.

    Repeated rows can be numbered in any order, as they are alike in all that the mix looks at.
    """
    named = docs.select(F.struct(*docs.columns).alias("document"), F.xxhash64("doc_id", "source", "text").alias("mark"))
    same = Window.partitionBy("mark").orderBy("document.doc_id", "document.source")
    return named.withColumn("number", F.row_number().over(same))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """``docs`` mixed to the target weights, with the same columns, in the order of the schedule.

    Only whole texts remain: a copy is there if the mix takes half of its
    words or more, at the first slot that takes some.  Texts without words go.
    ``docs`` is read twice instead of keeping a copy of all texts, so it has to
    give the same rows each time, as a stored table does.
    """
    marks = docs.select("doc_id", "source", F.xxhash64("doc_id", "source", "text").alias("mark"), _n_words().alias("size"))
    marks = stored(marks, "mix-marks")
    number = F.row_number().over(Window.partitionBy("mark").orderBy("doc_id", "source"))
    sizes = stored(marks.select("doc_id", "source", "size", F.struct("mark", number.alias("number")).alias("row")), "mix-sizes")
    mix, _ = mixed_blocks(sizes)
    copies = mix.groupBy("row", "time").agg(F.sum("words").alias("words"), F.min("slot").alias("slot"))
    whole = copies.join(sizes.select("row", "size"), "row").filter("words * 2 >= size")
    whole = stored(whole.select("row.mark", F.col("row.number").alias("_number"), "slot"), "mix-copies")
    # as an equality it would become a join key, and all texts would be shuffled once more
    found = _numbered(docs).join(whole, "mark").filter("number between _number and _number")
    return found.select("document", "slot").orderBy("slot").select("document.*")
