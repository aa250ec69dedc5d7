"""Find credentials in text: known forms, and strings too random to be words.

Three kinds are recognised by their form: ``assign`` (a value assigned to a
name such as ``password``), ``access`` (an access key id) and ``hex`` (a long
hexadecimal number).  A fourth, ``entropy``, slides a window over every other
long string of letters and digits and measures the Shannon entropy of the
characters inside.  Entering and leaving characters change the counts, so each
step costs the same however long the window is.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderhouse.llm.common import UPPER

KINDS = ("assign", "access", "hex", "entropy")
ASSIGNED = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGNED_CHARS = 8
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX_NUMBER = r"[0-9a-f]{32,}"

WINDOW = 20
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
ALPHABET = UPPER + UPPER.lower() + "0123456789+/_=-"
# Least entropy of a window, in bits a character, by the class of characters in the string.
HEX_DIGITS, HEX_BITS = r"^[0-9a-fA-F-]+$", 3.0
ONE_CASE, ONE_CASE_BITS = r"^([a-z0-9_-]+|[A-Z0-9_-]+)$", 3.5
OTHER_BITS = 3.7
# Random-looking strings that are no secrets: UUIDs, paths and placeholders.
ALLOWED = (
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^/?([a-z_-]+/)+[a-z0-9_-]*$",
    r"(?i)example|sample|placeholder|x{6}",
)
SPANS = "array<struct<start: int, kind: int, stop: int, text: string>>"


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _found(text: Column, pattern: str, kind: str) -> Column:
    """All matches from left to right, as structs that sort by start and then kind.

    A match lies where its text next occurs after the match before it: at any
    earlier occurrence the pattern would have matched too.
    """

    def place(done: Column, match: Column) -> Column:
        after = F.coalesce(F.try_element_at(done, F.lit(-1))["stop"], F.lit(0))
        start = F.position(match, text, after + 1) - 1
        span = lambda x: F.struct(
            x.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (x + F.length(match)).alias("stop"), match.alias("text")
        )
        return F.concat(done, F.array(_with(start, span)))

    return F.aggregate(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.array().cast(SPANS), place)


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """The highest Shannon entropy, in bits a character, of ``window`` characters in a row.

    ``string`` has characters of ``ALPHABET`` only.  The entropy is
    ``log2(window) - sum(n * log2(n)) / window`` over the counts ``n`` of the
    characters inside; ``total`` is that sum.  A string shorter than the
    window gives minus infinity.
    """
    codes = F.transform(F.filter(F.split(string, ""), lambda c: c != ""), lambda c: F.instr(F.lit(ALPHABET), c))
    steps = lambda codes: F.zip_with(
        codes,
        F.slice(F.concat(F.array_repeat(F.lit(0), window), codes), F.lit(1), F.size(codes)),
        lambda enters, leaves: F.struct(enters.alias("enters"), leaves.alias("leaves")),
    )
    weight = lambda n: F.when(n > 1, n * F.log2(n)).otherwise(0.0)

    def slide(state: Column, step: Column) -> Column:
        enters, leaves = step["enters"], step["leaves"]
        more, fewer = F.element_at(state["counts"], enters), F.element_at(state["counts"], leaves)
        total = (
            F.when(enters == leaves, state["total"])
            .when(leaves == 0, state["total"] + weight(more + 1) - weight(more))
            .otherwise(state["total"] + weight(more + 1) - weight(more) + weight(fewer - 1) - weight(fewer))
        )
        change = lambda n, i: n + (i + 1 == enters).cast("int") - (i + 1 == leaves).cast("int")
        return _with(
            total,
            lambda now: F.struct(
                F.transform(state["counts"], change).alias("counts"),
                now.alias("total"),
                (state["seen"] + 1).alias("seen"),
                F.when(state["seen"] + 1 >= window, F.least(state["least"], now)).otherwise(state["least"]).alias("least"),
            ),
        )

    empty = F.struct(
        F.array_repeat(F.lit(0), len(ALPHABET)).alias("counts"),
        F.lit(0.0).alias("total"),
        F.lit(0).alias("seen"),
        F.lit(float("inf")).alias("least"),
    )
    return F.aggregate(_with(codes, steps), empty, slide, lambda end: F.log2(F.lit(float(window))) - end["least"] / window)


def _random(string: Column, allowed: Sequence[str]) -> Column:
    least = F.when(string.rlike(HEX_DIGITS), HEX_BITS).when(string.rlike(ONE_CASE), ONE_CASE_BITS).otherwise(OTHER_BITS)
    suspect = string.rlike("[0-9]") & string.rlike("[A-Za-z]")
    for pattern in allowed:
        suspect = suspect & ~string.rlike(pattern)
    return F.when(suspect, window_entropy(string) >= least).otherwise(False)


def find_secrets(text: Column, allowed: Sequence[str] = ALLOWED) -> Column:
    """The secrets in a text, by start and kind.

    An array of ``start``, ``kind`` (an index into ``KINDS``), ``stop``
    (exclusive) and ``text``; places count characters.  Matches of one kind
    don't overlap, those of different known forms may.  Random strings that
    overlap a known form, or match one of ``allowed``, are left out.  A null
    or empty text has none.
    """

    def search(text: Column) -> Column:
        assigned = F.filter(
            _found(text, ASSIGNED, "assign"), lambda m: F.length(F.regexp_extract(m["text"], ASSIGNED, 2)) >= ASSIGNED_CHARS
        )
        known = F.concat(assigned, _found(text, ACCESS_KEY, "access"), _found(text, HEX_NUMBER, "hex"))
        apart = lambda m, known: ~F.exists(known, lambda k: (k["start"] < m["stop"]) & (m["start"] < k["stop"]))
        unknown = lambda known: F.filter(
            _found(text, CANDIDATE, "entropy"), lambda m: apart(m, known) & _random(m["text"], allowed)
        )
        return _with(known, lambda known: F.array_sort(F.concat(known, unknown(known))))

    return _with(F.coalesce(text, F.lit("")), search)


def span_names(spans: Column) -> Column:
    """Spans as ``kind:start:stop``, comma-joined."""
    kinds = F.lit(list(KINDS))
    name = lambda s: F.concat_ws(":", F.element_at(kinds, s["kind"] + 1), s["start"].cast("string"), s["stop"].cast("string"))
    return F.array_join(F.transform(spans, name), ",")


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """The text with every span replaced by ``mark``; overlapping spans give one mark."""

    def cut(done: Column, span: Column) -> Column:
        between = F.substring(text, done["upto"] + 1, span["start"] - done["upto"])
        return F.struct(
            F.when(span["start"] < done["upto"], done["text"]).otherwise(F.concat(done["text"], between, F.lit(mark))).alias("text"),
            F.greatest(done["upto"], span["stop"]).alias("upto"),
        )

    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("upto"))
    rest = lambda done: F.concat(done["text"], F.substring(text, done["upto"] + 1, F.length(text)))
    return F.aggregate(spans, start, cut, rest)
