"""Drop lines that recur across documents, also with varying fields.

Lines are parsed like log messages, by a tree of fixed depth.  A word with a
digit is a variable field.  A line goes to a leaf by its number of words and
its first ``LEADING`` words.  Lines of a leaf that agree in ``FIXED_PERCENT`` of
their words have one template, whose other words are variable fields.  A line
that recurs as it is, and each line whose template recurs, is dropped from
every document, however many unrelated lines its leaf has.

The longer a line, the less likely it recurs by chance: it must occur in so
many documents that the words seen again reach ``repeated_words``.  Lines with few letters always stay.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import chain, groupby, islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderhouse.llm.common import stored

LEADING = 2
FIELD = "<*>"
REPEATED_WORDS = 20
# Share of a line's words that must agree with the template.
FIXED_PERCENT = 70
# Leaves with more distinct lines are divided further.
LEAF_LINES = 2048
# Lines with fewer than eight letters, such as a lone bracket or a row of figures, are no templates.
LETTERS = r"(?:\p{L}\P{L}*+){8}"


def _lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line with words: its document, place, words with fields masked, and leaf."""
    words = F.split(F.btrim("line", F.lit(" \t\r\f\v")), r"\s+")
    # Few lines have digits; the others need no look at each word.
    masked = F.when(
        F.col("line").rlike("[0-9]"), F.transform(words, lambda w: F.when(w.rlike("[0-9]"), FIELD).otherwise(w))
    ).otherwise(words)
    return (
        docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("content"), F.posexplode(F.split(text_col, "\n")).alias("place", "line"))
        .where(F.col("line").rlike(LETTERS))
        .select("id", "content", "place", masked.alias("words"))
        .withColumn("n_words", F.size("words"))
        .withColumn("leaf", F.xxhash64("n_words", F.slice("words", 1, LEADING)))
        .withColumn("line", F.xxhash64("words"))
    )


def _recurs(n_words: str, documents: str, repeated_words: int) -> Column:
    return F.col(n_words) * (F.col(documents) - 1) >= repeated_words


def _fixed_words(n_words: int) -> int:
    """In how many of its words a line must agree with another to be like it."""
    return -(-n_words * FIXED_PERCENT // 100)


def lines_alike(words: np.ndarray, line_no: int) -> np.ndarray:
    """Which lines of a leaf are like one of them.

    ``words`` has a row of word numbers for each line, 0 for a field, which
    agrees with nothing.  Every line is like itself.
    """
    line = words[line_no]
    alike = ((words == line) & (line != 0)).sum(axis=1) >= _fixed_words(len(line))
    alike[line_no] = True
    return alike


def _compared(variants: DataFrame, repeated_words: int, whole_leaves: bool) -> DataFrame:
    """Compare the ``open`` lines of each ``leaf`` and ``cell`` with all lines there, which are held in memory together.

    A line like others in enough documents comes back once, without ``other``.
    Unless the cells are whole leaves, a line that is like too few here comes
    back with each of them, itself included, to be summed up over all cells.
    """
    in_order = (
        variants.select("leaf", "cell", "n_words", "line", "open", "documents", "numbers")
        .repartition("leaf", "cell")
        .sortWithinPartitions("leaf", "cell", "n_words", "line")
    )
    names = in_order.columns

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = chain.from_iterable(zip(*(batch[name] for name in names)) for batch in batches)
        found = chain.from_iterable(of_cell(list(group)) for _, group in groupby(rows, lambda row: row[:3]))
        while chunk := list(islice(found, 65_536)):
            # As objects at first: numbers beside a missing one would be rounded to floats.
            found_lines = pd.DataFrame(chunk, columns=["line", "other", "n_words", "documents"], dtype=object)
            yield found_lines.astype({"line": "int64", "other": "Int64", "n_words": "int32", "documents": "int64"})

    def of_cell(rows: list[tuple]) -> Iterator[tuple]:
        n_words = rows[0][2]
        lines, undecided, documents, numbers = zip(*(row[3:] for row in rows))
        documents, words = np.array(documents), np.stack(numbers)
        for i in np.flatnonzero(undecided).tolist():
            line, alike = lines[i], lines_alike(words, i)
            in_all = documents[alike].sum()
            if n_words * (in_all - 1) >= repeated_words:
                yield line, None, n_words, in_all
            elif not whole_leaves and alike.sum() > 1:
                yield from ((line, lines[j], n_words, documents[j]) for j in np.flatnonzero(alike))

    return in_order.mapInPandas(find, "line long, other long, n_words int, documents long")


# Words that two lines must still agree in to be alike, besides the places that their leaf shares.
TO_AGREE = f"CAST((n_words * {FIXED_PERCENT} + 99) DIV 100 AS INT) - size(shared)"


def _divided(variants: DataFrame) -> DataFrame:
    """The lines of crowded leaves in smaller ones, such that lines alike still meet.

    Lines that are alike differ in a limited number of words.  With one more
    piece than that, at least one piece of both lines is the same.  So each
    line goes to one leaf for each of its pieces.  Leaves with one line are left
    out, as are those where no line is ``open``, that is, still to be decided.
    """
    rest = "filter(sequence(0, n_words - 1), place -> NOT array_contains(shared, place))"
    pieces = stored(
        variants.withColumn("to_agree", F.expr(TO_AGREE))
        .where("to_agree > 0")
        .withColumn("rest", F.expr(rest))
        .withColumn("pieces", F.expr("size(rest) - to_agree + 1"))
        .withColumn("piece", F.explode(F.expr("sequence(0, pieces - 1)")))
        .withColumn("places", F.expr("filter(rest, (place, i) -> i % pieces = piece)"))
        .withColumn("agreed", F.expr("transform(places, place -> numbers[place])"))
        .where("NOT array_contains(agreed, 0L)")
        .select(F.xxhash64("leaf", "piece", "agreed").alias("leaf"), "line", "open", F.concat("shared", "places").alias("shared")),
        "pieces",
    )
    shared_pieces = pieces.groupBy("leaf").agg(F.count("*").alias("lines"), F.bool_or("open").alias("any_open")).where("lines > 1 AND any_open")
    words = variants.select("line", "n_words", "documents", "numbers").dropDuplicates(["line"])
    return pieces.join(shared_pieces.select("leaf"), "leaf").join(words, "line")


def _perhaps_in(lines: DataFrame, leaves: DataFrame) -> DataFrame:
    """The lines of ``leaves`` and few others, found without a shuffle of the words.

    The leaves are marked in 2^24 bits, a table of bounded size.
    """
    marks = leaves.groupBy(F.shiftrightunsigned("leaf", 46).alias("slot")).agg(F.bit_or(F.expr("shiftleft(1L, CAST(leaf & 63 AS INT))")).alias("bits"))
    marked = F.getbit(marks["bits"], lines["leaf"].bitwiseAND(63).cast("int")) == 1
    return lines.join(F.broadcast(marks), (F.shiftrightunsigned(lines["leaf"], 46) == marks["slot"]) & marked, "left_semi")


def recurring_lines(lines: DataFrame, worded: DataFrame, repeated_words: int = REPEATED_WORDS) -> DataFrame:
    """The distinct ``line`` hashes to drop.

    ``worded`` has the same lines with their words, which are only read for
    leaves that can have a template.
    """
    by_line = stored(
        lines.select("leaf", "line", "n_words", "id", "content").distinct().groupBy("leaf", "line", "n_words").agg(F.count("*").alias("documents")),
        "lines",
    )
    mixed_leaves = stored(
        by_line.groupBy("leaf", "n_words")
        .agg(F.count("*").alias("lines"), F.sum("documents").alias("in_leaf"))
        .where((F.col("lines") > 1) & (F.col("n_words") > LEADING))
        .where(_recurs("n_words", "in_leaf", repeated_words))
        .select("leaf"),
        "leaves",
    )
    words = _perhaps_in(worded, mixed_leaves).select("line", "words").dropDuplicates(["line"])
    numbers = F.transform("words", lambda w: F.when(w == FIELD, F.lit(0).cast("long")).otherwise(F.xxhash64(w)))
    leading = F.filter(F.sequence(F.lit(0), F.lit(LEADING - 1)), lambda place: F.get("numbers", place) != 0)
    variants = stored(
        by_line.join(mixed_leaves, "leaf").join(words, "line").withColumns({"numbers": numbers, "open": F.lit(True)}).withColumn("shared", leading).drop("words"),
        "variants",
    )
    found = by_line.where(_recurs("n_words", "documents", repeated_words)).select("line")
    sizes = stored(variants.groupBy("leaf").agg(F.count("*").alias("in_leaf")).where(F.col("in_leaf") > _cell_lines(repeated_words)), "crowded")
    small = variants.join(sizes, "leaf", "left_anti").withColumn("cell", F.lit(0))
    found = found.unionByName(_compared(small, repeated_words, whole_leaves=True).select("line"))
    if not sizes.isEmpty():
        found = found.unionByName(_lines_of_crowded_leaves(variants.join(sizes, "leaf", "left_semi"), repeated_words))
    return found.distinct()


def _cell_lines(repeated_words: int) -> int:
    """How many lines are compared as a whole: so many that a larger group of lines alike always recurs."""
    return max(LEAF_LINES, repeated_words)


def _lines_of_crowded_leaves(variants: DataFrame, repeated_words: int) -> DataFrame:
    """The lines that are like others in enough documents, in leaves too large to compare as a whole.

    Each leaf is first compared in cells of bounded size, which finds the lines
    of templates with very many variants.  All go on to smaller leaves, so that
    the others meet every line like them.  In a leaf with few undecided lines,
    each cell gets all of these; a leaf with many is divided further.
    """
    most = _cell_lines(repeated_words)
    compared = []
    while not variants.isEmpty():
        sizes = stored(variants.groupBy("leaf").agg(F.count("*").alias("in_leaf"), F.count_if("open").alias("undecided")), "sizes")
        cells = F.ceil(F.col("in_leaf") / most)
        own = F.array(F.pmod(F.xxhash64("line"), cells))
        cell = F.when(F.col("open") & (F.col("undecided") <= most), F.sequence(F.lit(0).cast("long"), cells - 1)).otherwise(own)
        in_cells = variants.join(sizes, "leaf").withColumn("cell", F.explode(cell))
        found = stored(_compared(in_cells, repeated_words, whole_leaves=False), "compared")
        crowded = variants.join(sizes.where(F.col("undecided") > most), "leaf", "left_semi")
        # Where the leaf's places are enough to agree in, all its lines are alike.
        same = crowded.where(f"{TO_AGREE} <= 0").select("line", F.lit(None).cast("long").alias("other"), "n_words", "documents")
        compared += [found, same]
        done = found.where("other IS NULL").select("line").distinct().withColumn("done", F.lit(True))
        marked = crowded.join(done, "line", "left").withColumn("open", F.col("open") & F.col("done").isNull())
        variants = stored(_divided(marked), "variants")
    every = reduce(DataFrame.unionByName, compared)
    summed = every.where("other IS NOT NULL").distinct().groupBy("line", "n_words").agg(F.sum("documents").alias("in_all"))
    return every.where("other IS NULL").select("line").unionByName(
        summed.where(_recurs("n_words", "in_all", repeated_words)).select("line")
    )


def drop_recurring_lines(
    docs: DataFrame, repeated_words: int = REPEATED_WORDS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """All documents without the lines that recur across them; adds ``n_lines`` and ``n_dropped``.

    Lines end at ``\\n``.  Blank lines stay, as does everything in a line that
    is kept.  Rows that repeat id and text count as one document and get the
    same result.  A null text stays null and has no lines.  Columns of the
    input named like the two new ones are replaced.
    """
    worded = _lines(docs, id_col, text_col)
    lines = stored(worded.drop("words"), "parsed")
    dropped = (
        lines.select("id", "content", "place", "line")
        .join(recurring_lines(lines, worded, repeated_words), "line")
        .groupBy("id", "content")
        .agg(F.collect_set("place").alias("dropped_places"))
    )
    key = docs[id_col].eqNullSafe(dropped["id"]) & (F.xxhash64(docs[text_col]) == dropped["content"])
    places = F.coalesce(dropped["dropped_places"], F.array().cast("array<int>"))
    parts = F.split(docs[text_col], "\n")
    kept = F.array_join(F.filter(parts, lambda line, i: ~F.array_contains(places, i)), "\n")
    text = F.when(dropped["dropped_places"].isNull(), docs[text_col]).otherwise(kept).alias(text_col)
    columns = [text if c == text_col else docs[c] for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return docs.join(dropped, key, "left").select(
        *columns, F.when(parts.isNull(), 0).otherwise(F.size(parts)).alias("n_lines"), F.size(places).alias("n_dropped")
    )
