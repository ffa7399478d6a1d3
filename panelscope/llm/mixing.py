"""Mixing sources to target weights with a low-discrepancy schedule.

A source's documents are shuffled and laid end to end, then cut into blocks of
equally many words. The mix is a sequence of slots, one block each. Slots lie
on a line where every source owns a stretch as long as its target, and are
visited in van der Corput order, the numbers 0, 1, 2, ... with their binary
digits reversed. Any run of the mix therefore holds each source close to its
weight. A source's slots are ranked by their place in the mix and joined to its
blocks by rank, starting over when the source is used up.

Running totals within a source are taken in two steps, over pieces of its
shuffled order and then within a piece, so a source of any size is spread over
many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelscope.llm.text import checkpointed, single_spaced, whole_text, word_count

#: Rows of one piece of a source's order, on average.
PIECE_ROWS = 2_000


def _running(rows: DataFrame, source: str, order: Column, value: Column, name: str, pieces: int) -> DataFrame:
    """``rows`` with ``name``: the sum of ``value`` over rows of the same source that come earlier in ``order``.

    ``order`` is a long from 0 to 2**62, spread evenly; ties go by ``row``.
    """
    width = (1 << 62) // pieces + 1
    cut = rows.withColumn("_order", order).withColumn("_value", value).withColumn(
        "_piece", F.floor(F.col("_order") / F.lit(width)).cast("int"))
    totals = cut.groupBy(source, "_piece").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(source).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        F.col(source).alias("_s"), F.col("_piece").alias("_p"), F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy(source, "_piece").orderBy("_order", "row").rowsBetween(Window.unboundedPreceding, -1)
    return (
        cut.join(starts, (F.col(source) == F.col("_s")) & (F.col("_piece") == F.col("_p")))
        .withColumn(name, F.col("_start") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .drop("_s", "_p", "_start", "_order", "_value", "_piece")
    )


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` for each source of ``sizes`` (``source, size``).

    Sources in code-point order, NULL last, weigh ``weights`` in turn and share
    ``share`` times all words. No target exceeds ``most`` times its source's
    size; what is over goes to the others by weight, until none is above.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    # One row per source from here on.
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn(
        "weight", F.element_at(cycle, (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int")))
    cap = F.col("source_size") * F.lit(float(most))
    # Filling all sources alike by weight, those with the least room a weight are full first.
    fill = Window.orderBy(cap / F.col("weight"), F.col("source").isNull(), "source")
    everything = Window.partitionBy()
    left = F.sum("source_size").over(everything) * share - F.coalesce(
        F.sum(cap).over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    level = sources.withColumn("level", left / open_weight).withColumn("full", F.col("level") * F.col("weight") >= cap)
    final = F.min(F.when(~F.col("full"), F.struct(cap / F.col("weight"), "level"))).over(everything)["level"]
    return level.withColumn("final", final).select(
        "source", "source_size",
        F.when(F.col("full") | F.col("final").isNull(), cap).otherwise(
            F.least(cap, F.col("final") * F.col("weight"))).alias("target"))


def _reversed_bits(number: Column, bits: int) -> Column:
    """The lowest ``bits`` binary digits of ``number`` in reverse."""
    return F.conv(F.reverse(F.lpad(F.bin(number), bits, "0")), 2, 10).cast("long")


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    block_words: int = 1024,
    beside: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and the mix itself.

    The first table has one row per row of ``docs``: ``row, doc_id, size,
    source_size, target``. The second holds the mix in pieces: ``position`` of
    the slot, ``epoch`` (how often its source was used up before), ``row``,
    ``doc_id``, ``from_word`` and ``words``. A source's pieces add up to its
    target, rounded down to whole words. Each epoch takes a document once at
    most, from its first word on. Texts without words are never taken. The
    shuffle depends on ids and sizes only, so reruns agree. Both tables also get
    the columns ``beside``; others are not read.
    """
    sizes = checkpointed(docs.select("doc_id", "source", word_count(whole_text()).alias("size"), *beside))
    sizes = sizes.withColumn("row", F.monotonically_increasing_id())
    targets = source_targets(sizes, weights, share, most)
    targets = checkpointed(targets.withColumn("key", F.xxhash64(F.col("source").isNull(), "source")))
    rows = checkpointed(
        sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).select(
            "row", "doc_id", "key", "size", "source_size", "target", *beside))
    pieces = max(1, rows.count() // PIECE_ROWS)
    shuffled = _running(rows.filter("size > 0"), "key", F.shiftrightunsigned(F.xxhash64("doc_id", "size"), 2),
                        F.col("size"), "start", pieces)
    first, last = F.col("start"), F.col("start") + F.col("size")
    blocks = shuffled.select(
        "key", "row", "doc_id", "start", "size", *beside,
        F.explode(F.sequence(F.floor(first / block_words), F.floor((last - 1) / block_words))).alias("block"))

    slots = _slots(targets, block_words)
    # A slot takes its block from the first word to the last that the target leaves room for.
    low = F.greatest(F.col("start"), F.col("block") * block_words)
    high = F.least(F.col("start") + F.col("size"), F.col("block") * block_words + F.col("room"))
    taken = blocks.join(slots, ["key", "block"]).filter(high > low).select(
        "position", "epoch", "row", "doc_id", (low - F.col("start")).alias("from_word"), (high - low).alias("words"), *beside)
    return rows.drop("key"), taken


def _slots(targets: DataFrame, block_words: int) -> DataFrame:
    """The schedule: ``key, block, epoch, position, room`` (words to take) of every slot."""
    words = F.floor("target").cast("long")
    full, rest = F.floor(words / F.col("source_size")), words % F.col("source_size")
    a_pass = F.ceil(F.col("source_size") / block_words)
    counted = targets.filter("source_size > 0 AND target >= 1").select(
        "key", "source_size", a_pass.alias("a_pass"), words.alias("words"),
        (full * a_pass + F.ceil(rest / block_words)).alias("n"))
    before = Window.orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    counted = checkpointed(counted.withColumn("line_start", F.coalesce(F.sum("n").over(before), F.lit(0))))
    total = counted.agg(F.sum("n")).first()[0] or 0
    bits = max(1, int(total).bit_length())
    runs = counted.withColumn("run", F.explode(F.sequence(F.lit(0), F.floor((F.col("n") - 1) / PIECE_ROWS))))
    line = runs.repartition("key", "run").withColumn("row", F.explode(F.sequence(
        F.col("line_start") + F.col("run") * PIECE_ROWS,
        F.col("line_start") + F.least(F.col("n"), (F.col("run") + 1) * PIECE_ROWS) - 1)))
    placed = line.withColumn("position", _reversed_bits(F.col("row"), bits))
    order = F.shiftleft("position", 62 - bits)
    ranked = _running(placed, "key", order, F.lit(1), "rank", max(1, total // PIECE_ROWS))
    block = F.col("rank") % F.col("a_pass")
    epoch = F.floor(F.col("rank") / F.col("a_pass"))
    left = F.col("words") - epoch * F.col("source_size") - block * block_words
    return ranked.select("key", block.alias("block"), epoch.alias("epoch"), "position",
                         F.least(left, F.lit(block_words)).alias("room"))


def words_taken(docs: DataFrame, **how) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` of every row: the words the mix takes, repeats counted."""
    rows, taken = mix(docs, **how)
    sums = taken.groupBy("row").agg(F.sum("words").alias("taken"))
    return rows.join(sums, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, **how) -> DataFrame:
    """``docs`` as the mix takes them: one row for each epoch a document is in.

    A document at the end of its source's last epoch is cut after the last word
    taken, its words then joined by single spaces. Documents without words, and those the mix doesn't reach, go.
    """
    # Ids may be missing or shared, so a hash of the whole row tells which one is used.
    marked = docs.withColumn("_mark", F.xxhash64(*[x for c in docs.columns for x in (F.col(c).isNull(), F.col(c))]))
    rows, taken = mix(marked, beside=["_mark"], **how)
    if not rows.groupBy("doc_id", "_mark").count().filter("count > 1").isEmpty():
        # Each row that is repeated whole has uses of its own; one copy of its text serves them all.
        marked = marked.dropDuplicates(["doc_id", "_mark"])
    uses = taken.groupBy("doc_id", "_mark", "row", "epoch").agg(F.sum("words").alias("_words")).select(
        F.col("doc_id").alias("_id"), F.col("_mark").alias("_used"), "_words")
    return _cut(marked, uses).drop("_mark")


def _cut(docs: DataFrame, uses: DataFrame) -> DataFrame:
    words = F.split(F.trim(single_spaced(whole_text())), " ")
    start = F.array_join(F.slice(words, 1, F.col("_words").cast("int")), " ")
    partial = F.col("_words") < word_count(whole_text())
    joined = docs.join(uses, docs["doc_id"].eqNullSafe(uses["_id"]) & (docs["_mark"] == uses["_used"]))
    text = F.when(partial, start).otherwise(F.col("text"))
    cut = joined.withColumn("text", text)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(partial, F.length("text").cast(docs.schema["n_chars"].dataType))
                             .otherwise(F.col("n_chars")))
    return cut.select(*docs.columns)
