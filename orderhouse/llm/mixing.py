"""Mixing sources of documents to target weights.

Every source's words are laid end to end and cut into blocks of fixed length.
The mix is a sequence of output shards with a fixed number of slots.  Each
shard draws how many of its slots go to which source; a source's slots are
numbered through all shards, and a pseudorandom permutation of its block
numbers says which block a slot takes.  A source that is used more than once
runs through a new permutation each time, so no block comes up a third time
before all have come up twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderhouse.llm.common import running_total, stored, word_count

WEIGHTS = (5, 2, 1)
BLOCK_WORDS = 256
SHARD_SLOTS = 16_384
# Offsets are summed in this many buckets per source, each small enough for one task.
BUCKET_BITS = 12
PERMUTATION_ROUNDS = 24


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, limit: float) -> DataFrame:
    """Words that the mix should take from each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  Sources
    in code-point order, null last, get ``weights`` in turn and divide
    ``share`` times all words among them.  A target above ``limit`` times its
    source's size is cut to that, and the excess is divided again by weight.
    The level at which that ends is the largest of the levels found by cutting
    the sources one after the other, the scarcest first.

    Adds ``source_no``, ``weight`` and ``target``.  The windows run over one
    row per source.
    """
    everything = Window.partitionBy()
    scarcest = Window.orderBy("full_at", "source_no")
    earlier = scarcest.rowsBetween(Window.unboundedPreceding, -1)
    later = scarcest.rowsBetween(0, Window.unboundedFollowing)
    wanted = F.least(F.lit(share), F.lit(limit)) * F.sum("source_size").over(everything)
    weight_of = F.element_at(F.lit(list(weights)), (F.col("source_no") % len(weights) + 1).cast("int"))
    return (
        sizes.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
        .withColumn("weight", weight_of)
        .withColumn("cap", F.col("source_size") * F.lit(float(limit)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("left", wanted - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0)))
        .withColumn("level", F.col("left") / F.sum("weight").over(later))
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "source_no", "weight", "target")
    )


def _plan_draws(targets: DataFrame, block_words: int) -> DataFrame:
    """Blocks per source and the source's stretch of the unit interval, by its number of slots."""
    so_far = Window.orderBy("source_no").rowsBetween(Window.unboundedPreceding, 0)
    return (
        targets.where("source_size > 0")
        .withColumn("blocks", F.ceil(F.col("source_size") / block_words))
        .withColumn("slots", F.col("target") * F.col("blocks") / F.col("source_size"))
        .withColumn("all_slots", F.sum("slots").over(Window.partitionBy()))
        .withColumn("upto", F.sum("slots").over(so_far) / F.col("all_slots"))
        .withColumn("from", F.coalesce(F.lag("upto").over(Window.orderBy("source_no")), F.lit(0.0)))
        .withColumn("upto", F.when(F.lead("upto").over(Window.orderBy("source_no")).isNull(), 1.0).otherwise(F.col("upto")))
    )


def _uniform(*keys: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*keys), 11) / F.lit(float(1 << 53))


def _permuted(index: Column, size: Column, *keys: Column) -> Column:
    """Where a pseudorandom permutation of ``0 .. size - 1`` sends ``index``.

    Swap-or-not shuffle (Hoang, Morris and Rogaway): each round pairs the
    numbers up and swaps a pair or not by a keyed coin, so any size works.
    """

    def swapped(x: Column, i: Column) -> Column:
        partner = F.pmod(F.xxhash64(i, size, *keys) - x, size)
        return F.when(F.xxhash64(F.greatest(x, partner), i, *keys) % 2 == 0, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(PERMUTATION_ROUNDS)), index, swapped)


def draw_blocks(targets: DataFrame, block_words: int, shard_slots: int, limit: float, seed: int) -> DataFrame:
    """The mix as ``shard``, ``slot``, ``source_no`` and ``block``.

    Each slot of a shard draws a number from its own share of the unit
    interval and goes to the source whose stretch holds it.  That is a
    multinomial draw, but stratified, so that the totals stay near the
    targets.  Slots beyond ``limit`` uses of every block stay empty.
    """
    shards = F.ceil(F.col("all_slots") / shard_slots)
    plan = _plan_draws(targets, block_words).withColumn("shard", F.explode(F.sequence(F.lit(0).cast("long"), shards - 1)))
    size = F.greatest(F.least(F.lit(shard_slots), F.round("all_slots") - F.col("shard") * shard_slots), F.lit(0)).cast("long")

    def drawn_below(edge: str) -> Column:
        stratum = F.floor(F.col(edge) * F.col("size"))
        return stratum + (_uniform(F.lit(seed), F.col("shard"), stratum) < F.col(edge) * F.col("size") - stratum).cast("long")

    counts = (
        plan.withColumn("size", size)
        .withColumn("first_slot", drawn_below("from"))
        .withColumn("count", drawn_below("upto") - F.col("first_slot"))
        .where("count > 0")
        .withColumn("shards", F.expr("shard div 4096"))
    )
    numbered = running_total(counts, ["source_no"], "shards", ["shard"], "count", "first_use")
    use = F.col("first_use") + F.col("i")
    epoch = F.floor(use / F.col("blocks"))
    # A row here gives thousands of slots, so small partitions must not be merged.
    tasks = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        numbered.repartition(tasks, "source_no", "shard")
        .withColumn("i", F.explode(F.expr("sequence(0L, count - 1)")))
        .where(use < F.floor(F.lit(limit)) * F.col("blocks"))
        .select(
            "shard",
            (F.col("first_slot") + F.col("i")).alias("slot"),
            "source_no",
            _permuted(use - epoch * F.col("blocks"), F.col("blocks"), F.lit(seed), F.col("source_no"), epoch).alias("block"),
        )
    )


class SourceMix:
    """A mix of the sources of ``docs``.

    ``share`` is the size of the mix as a multiple of all words; no source
    gives more than ``limit`` (a whole number) times its words.  Documents with
    a null source form a source of their own, the last.  A document without
    words (null, empty or blank text) belongs to no block, so the mix never
    takes it.  Repeated rows count each.  Equal input gives an equal mix.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Sequence[int] = WEIGHTS,
        share: float = 1.5,
        limit: int = 2,
        block_words: int = BLOCK_WORDS,
        shard_slots: int = SHARD_SLOTS,
        seed: int = 0,
        id_col: str = "doc_id",
        text_col: str = "text",
        source_col: str = "source",
    ):
        self.block_words = block_words
        self._text = f"doc.`{text_col}`"
        self._docs = docs.select(
            F.struct("*").alias("doc"),
            F.col(source_col).alias("source"),
            word_count(F.col(text_col)).alias("size"),
            F.xxhash64(text_col, id_col).alias("place"),
        )
        sizes = self._docs.groupBy("source").agg(F.sum("size").alias("source_size"))
        self.targets = stored(source_targets(sizes, weights, share, limit), "targets")
        self.slots = draw_blocks(self.targets, block_words, shard_slots, limit, seed)

    def _placed(self) -> DataFrame:
        """Every document with ``start``, the words of its source before it."""
        placed = self._docs.join(self.targets, self._docs["source"].eqNullSafe(self.targets["source"])).drop("source")
        placed = placed.withColumn("bucket", F.shiftrightunsigned("place", 64 - BUCKET_BITS))
        return running_total(placed, ["source_no"], "bucket", ["place", "size"], "size", "start")

    def pieces(self) -> DataFrame:
        """Every document (``doc``) cut at the block edges of its source.

        Adds ``block``, the piece's first word and length within the document,
        and the source's number, size and target.  A document without words
        gives one piece without a block.
        """
        start, end, width = F.col("start"), F.col("start") + F.col("size"), self.block_words
        edge = F.col("block") * width
        return (
            self._placed()
            .withColumn("block", F.explode_outer(F.when(F.col("size") > 0, F.sequence(F.floor(start / width), F.floor((end - 1) / width)))))
            .withColumn("first_word", F.greatest(edge, start) - start)
            .withColumn("n_words", F.coalesce(F.least(edge + width, end) - F.greatest(edge, start), F.lit(0)))
        )

    def words_taken(self, id_col: str = "doc_id") -> DataFrame:
        """Words that the mix takes of each document, repeats counted."""
        return (
            self.pieces()
            .select(F.col(f"doc.{id_col}").alias(id_col), "size", "source_no", "source_size", "target", "block", "n_words")
            .join(self._uses(), ["source_no", "block"], "left")
            .groupBy(id_col)
            .agg(
                F.sum("n_words").alias("in_pieces"),
                F.first("source_size").alias("source_size"),
                F.first("target").alias("target"),
                F.sum(F.col("n_words") * F.coalesce("uses", F.lit(0))).alias("taken"),
            )
            .withColumnRenamed("in_pieces", "size")
        )

    def _uses(self) -> DataFrame:
        """How often the mix takes each block that it takes at all."""
        # The planner takes the exploded slots for a tiny table; a merge join keeps them from being broadcast.
        return self.slots.groupBy("source_no", "block").agg(F.count("*").alias("uses")).hint("merge")

    def _stretches(self, places: DataFrame) -> DataFrame:
        """``doc`` and ``piece`` for every row of ``places``, with its other columns.

        A row names a document by ``source_no`` and ``start``, and ``n_words``
        of its words from ``first_word``.  Each text is split once.  White
        space stays with the word behind it.
        """
        by_document = places.groupBy("source_no", "start").agg(F.collect_list(F.struct(*places.columns)).alias("places"))
        words = F.regexp_extract_all(self._text, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+(?:[\x20\x09-\x0D]+$)?"), F.lit(0))
        piece = F.array_join(F.slice("words", (F.col("at.first_word") + 1).cast("int"), F.col("at.n_words").cast("int")), "")
        return (
            # A document without words would have the same start as the next one.
            self._placed()
            .where("size > 0")
            .select("source_no", "start", "doc")
            .join(by_document.hint("merge"), ["source_no", "start"])
            .select("doc", "places", words.alias("words"))
            .select("doc", "words", F.explode("places").alias("at"))
            .select("doc", piece.alias("piece"), "at.*")
        )

    def documents(self, text_col: str = "text") -> DataFrame:
        """The mixed text by document: the columns of the input, a row for each stretch that the mix takes.

        Neighbouring blocks that are both taken give one stretch, so a document
        stays whole unless the mix leaves out a part of it.  What is taken
        twice comes in two rows.
        """
        taken = (
            self.pieces()
            .where("n_words > 0")
            .select("source_no", "start", "block", "first_word", "n_words")
            .join(self._uses(), ["source_no", "block"])
            .withColumn("copy", F.explode(F.expr("sequence(1L, uses)")))
        )
        in_order = Window.partitionBy("source_no", "start", "copy").orderBy("block")
        stretches = (
            taken.withColumn("stretch", F.col("block") - F.row_number().over(in_order))
            .groupBy("source_no", "start", "copy", "stretch")
            .agg(F.min("first_word").alias("first_word"), F.sum("n_words").alias("n_words"))
        )
        columns = [F.col("piece").alias(c) if c == text_col else F.col(f"doc.`{c}`").alias(c) for c in self._docs.schema["doc"].dataType.names]
        return self._stretches(stretches).select(*columns)

    def blocks(self, separator: str = "\n") -> DataFrame:
        """The mixed text by slot: ``shard``, ``slot``, ``source`` and ``text``, to be read in this order.

        Each text has ``block_words`` words, but for the last block of a
        source.  ``separator`` stands between the documents of a block.
        """
        pieces = self.pieces().where("n_words > 0").select("source_no", "start", "block", "first_word", "n_words")
        parts = F.array_sort(F.collect_list(F.struct("start", "piece")))
        texts = self._stretches(pieces).groupBy("source_no", "block").agg(F.array_join(parts["piece"], separator).alias("text"))
        return (
            texts.join(self.slots.hint("merge"), ["source_no", "block"])
            .join(self.targets.select("source_no", "source"), "source_no")
            .select("shard", "slot", "source", "text")
        )
