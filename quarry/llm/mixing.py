"""Mixing the sources of a collection to target weights.

Each source gives as many words as its weight asks for, but no document more than
a few times. A source's documents are shuffled into one stream of words, which is
cut into blocks of equal length. The blocks of all sources are then interleaved by
a low-discrepancy sequence: from wherever a reader starts, every source comes up
about as often as its weight says, without the runs and gaps of a random order.

The points of the van der Corput sequence (numbers with their binary digits
reversed) are mapped through the sources' cumulative numbers of blocks. Each of
its first 2 ** k points occurs once, so every source gets just its blocks. Point
p comes up at the place that reversing p gives, which is its slot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.rows import totals_before
from quarry.session import materialize

SPACE = " \t\n\v\f\r"


def word_count(text: Column) -> Column:
    """The number of runs without ASCII white space; 0 for a null text."""
    inner = F.trim(text, F.lit(SPACE))
    return F.when(F.coalesce(inner, F.lit("")) == "", 0).otherwise(F.size(F.split(inner, r"[ \t-\r]+"))).cast("long")


def targets(sources: DataFrame, share: float, most_repeats: float) -> DataFrame:
    """``sources`` (source_size, weight) with ``target``, the words that each should give.

    The targets are ``share`` times the sum of all sizes, split by weight. None is above
    ``most_repeats`` times its source's size: what is left over goes to the other
    sources by weight, until none is above.
    """
    limit = F.col("source_size") * F.lit(float(most_repeats))
    total, weights, at_most = sources.agg(F.sum("source_size"), F.sum("weight"), F.sum(limit)).first()
    goal = min(share * (total or 0), at_most or 0.0)
    level, before = goal / weights if weights else 0.0, 0
    while True:
        full = F.col("weight") * F.lit(level) > limit
        count, given, weights = sources.agg(F.count_if(full), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if count == before:
            return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))
        level, before = (goal - given) / weights if weights else float("inf"), count


def _slots(sources: DataFrame, points: int) -> DataFrame:
    """The slot of each block of ``sources`` (number, blocks, first_point): ``number``, ``block``, ``slot``."""
    step = 4096  # a large source's blocks are spread over tasks before they get a row each
    starts = sources.filter("blocks > 0").select("number", "blocks", "first_point", F.explode(F.expr(f"sequence(0, blocks - 1, {step})")).alias("start"))
    point = F.explode(F.expr(f"sequence(first_point + start, first_point + least(start + {step}, blocks) - 1)"))
    digits = F.lpad(F.bin("point"), max(1, (points - 1).bit_length()), "0")
    slots = (starts.repartition("number", "start").select("number", "first_point", point.alias("point"))
             .withColumn("slot", F.conv(F.reverse(digits), 2, 10).cast("long")))
    ranked = totals_before(slots.select("number", "first_point", "slot"), ["number", "slot"], rank=F.lit(1))
    return ranked.select("number", (F.col("rank") - F.col("first_point")).alias("block"), "slot")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5, most_repeats: float = 2,
                block_words: int = 8192, seed: int = 1) -> DataFrame:
    """Mix ``docs`` (doc_id, text, source) into one sequence of blocks of ``block_words`` words.

    Sources in the order of their names, null last, get ``weights`` in turn. Returns a
    row for each piece of a document in the mix: its block's ``slot`` (read them in
    rising order; some numbers stay free) and ``place`` there, and its ``start`` and
    ``length`` in words. A document that reaches over a block's end goes on in its
    source's next block. One that the mix doesn't take has a row without slot. All
    rows have ``row`` (a number of the document's row), ``doc_id``, ``source``, ``size``,
    ``source_size`` and ``target``.

    Words are runs without ASCII white space. The same rows and ``seed`` give the same
    mix. Null, empty and blank texts have size 0 and are never taken. Null and
    repeated doc_ids are mixed like any other row. An empty table gives no rows.
    """
    text, doc_id = F.col("text").cast("string"), F.col("doc_id").cast("long")
    sizes = materialize(docs.select(doc_id.alias("doc_id"), F.col("source").cast("string").alias("source"), word_count(text).alias("size"),
                                    F.xxhash64(F.lit(seed), doc_id).alias("turn"), F.xxhash64(text).alias("content")), "sizes")
    by_name = [F.asc_nulls_last("source")]
    sources = totals_before(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), by_name, number=F.lit(1), first_word="source_size")
    weight = F.get(F.array(*[F.lit(float(x)) for x in weights]), (F.col("number") % len(weights)).cast("int"))
    sources = targets(sources.withColumn("weight", weight), share, most_repeats)
    sources = sources.withColumn("words", F.round("target").cast("long")).withColumn("blocks", F.ceil(F.col("words") / block_words))
    sources = totals_before(sources, ["number"], first_point="blocks")
    slots = _slots(sources, sources.agg(F.sum("blocks")).first()[0] or 1)

    ordered = totals_before(sizes, [*by_name, "turn", F.asc_nulls_last("doc_id"), "content", "size"], row=F.lit(1), at="size")
    rows = ordered.join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name"))).select(
        "row", "doc_id", "source", "size", "source_size", "target", "number", "words", (F.col("at") - F.col("first_word")).alias("at"))
    # the stream begins anew as often as the source may repeat
    turns = F.explode(F.expr(f"sequence(0, CAST(ceil({float(most_repeats)}D) AS INT) - 1)")).alias("turn")
    spans = (rows.filter("size > 0").select("row", "number", "size", "words", "at", "source_size", turns)
             .withColumn("first", F.expr("at + turn * source_size")).withColumn("stop", F.expr("least(first + size, words)")).filter("first < stop"))
    blocks = F.explode(F.expr(f"sequence(first DIV {block_words}, (stop - 1) DIV {block_words})")).alias("block")
    begin = F.greatest(F.col("first"), F.col("block") * block_words)
    pieces = spans.select("row", "number", "first", "stop", blocks).select(
        "row", "number", "block", (begin % block_words).alias("place"), (begin - F.col("first")).alias("start"),
        (F.least(F.col("stop"), (F.col("block") + 1) * block_words) - begin).alias("length"))
    return (rows.join(pieces.join(slots, ["number", "block"]).drop("number", "block"), "row", "left")
            .withColumn("length", F.coalesce("length", F.lit(0))).drop("number", "words", "at"))
