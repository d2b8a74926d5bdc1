"""Document fingerprints that tell which paragraphs two versions of a text do not share.

A fingerprint is an invertible Bloom lookup sketch of a text's paragraphs.  Every
paragraph's digest is added to one cell in each of three tables; a cell holds how many
digests it got, their exclusive or, and the exclusive or of a check hash of each.
Subtracting two sketches cell by cell cancels what both texts have.  In what is left, a
cell with a single digest reveals it; taking it out of its other cells reveals more, and
so on until the sketch is empty.  If that gets stuck, there are more differences than the
sketch can hold, and it is tried again with tables of twice the size.

All of it is column expressions: each pair of texts is compared within its row, without a
shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from math import isqrt

from pyspark.sql import Column
from pyspark.sql import functions as F

from martcraft.llm.text import lines_of

# Cells in each of the three tables of a fingerprint.
TABLE_CELLS = 6
_TABLES = 3
# Up to so many cells, splitting them into groups costs more than it spares.
_ONE_GROUP = 48
# Enough to peel a sketch that isn't overfull; one that needs more is tried in a larger size.
_PEELINGS = 12
# Doublings of the size; the last has room for a hundred million differences.
_DOUBLINGS = 24


def paragraph_digests(text: Column) -> Column:
    """The distinct 64-bit digests of a text's paragraphs, which line feeds separate; blank ones don't count."""
    paragraphs = F.filter(lines_of(text), lambda p: F.length(F.btrim(p)) > 0)
    return F.array_distinct(F.transform(paragraphs, lambda p: F.xxhash64(p)))


def _items(digests: Column) -> Column:
    return F.transform(digests, lambda d: F.struct(F.lit(1).alias("n"), d.alias("key")))


def _size(cells: int) -> Column:
    """A number of cells for each table, with the groups that they are looked for in, worked out beforehand."""
    width = cells if cells <= _ONE_GROUP else isqrt(cells)
    return F.struct(*[F.lit(n).alias(name) for name, n in (("cells", cells), ("width", width), ("last_group", (cells - 1) // width))])


def _sketch(items: Column, size: Column) -> Column:
    """The cells of all tables; each item's digest is added ``n`` times, 1 or -1."""
    empty = F.struct(F.lit(0).alias("n"), F.lit(0).cast("long").alias("key"), F.lit(0).cast("long").alias("check"))

    def add(cell: Column, item: Column) -> Column:
        return F.struct(
            (cell["n"] + item["n"]).alias("n"),
            cell["key"].bitwiseXOR(item["key"]).alias("key"),
            cell["check"].bitwiseXOR(F.xxhash64(item["key"])).alias("check"),
        )

    # Digests are dealt to groups of cells first, as looking for each cell's among all would take a time
    # that grows with the square of a long text.
    cells, width, last_group = (size[name] for name in ("cells", "width", "last_group"))

    def table(number: int) -> Column:
        # Each table places a digest by other bits of it.
        placed = F.transform(items, lambda i: F.struct(
            i["n"].alias("n"), i["key"].alias("key"), F.pmod(F.shiftright(i["key"], 21 * number), cells).cast("int").alias("at")
        ))

        def dealt(own: Column, last: Column, digit: Callable[[Column], Column]) -> Column:
            return F.transform(F.sequence(F.lit(0), last), lambda d: F.filter(own, lambda i: digit(i["at"]) == d))

        groups = F.transform(F.array(placed), lambda own: dealt(own, last_group, lambda at: (at / width).cast("int")))[0]
        each = F.flatten(F.transform(groups, lambda own: dealt(own, width - 1, lambda at: at % width)))
        return F.transform(F.slice(each, F.lit(1), cells), lambda own: F.aggregate(own, empty, add))

    return F.concat(*[table(t) for t in range(_TABLES)])


def _subtract(left: Column, right: Column) -> Column:
    return F.zip_with(left, right, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"),
        a["key"].bitwiseXOR(b["key"]).alias("key"),
        a["check"].bitwiseXOR(b["check"]).alias("check"),
    ))


def _peel(difference: Column, size: Column) -> Column:
    """The digests of a subtracted sketch with their sign, or NULL if it can't be emptied."""

    def lone(sketch: Column) -> Column:
        single = F.filter(sketch, lambda c: (F.abs(c["n"]) == 1) & (c["check"] == F.xxhash64(c["key"])))
        # A digest may be alone in several tables.  Distinct texts are found by hashing, unlike distinct structs.
        named = F.array_distinct(F.transform(single, lambda c: F.concat_ws(" ", c["n"], c["key"])))
        return F.transform(named, lambda t: F.struct(
            F.substring_index(t, " ", 1).cast("int").alias("n"), F.substring_index(t, " ", -1).cast("long").alias("key")
        ))

    def step(state: Column, _: Column) -> Column:
        def without(found: Column) -> Column:
            return F.when(F.size(found) == 0, state).otherwise(F.struct(
                _subtract(state["cells"], _sketch(found, size)).alias("cells"),
                F.concat(state["found"], found).alias("found"),
            ))

        return F.transform(F.array(lone(state["cells"])), without)[0]

    start = F.struct(
        difference.alias("cells"), F.array().cast("array<struct<n:int,key:bigint>>").alias("found")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_PEELINGS)), start, step,
        lambda end: F.when(F.forall(end["cells"], lambda c: (c["n"] == 0) & (c["key"] == 0)), end["found"]),
    )


def differing_paragraphs(old: Column, new: Column) -> Column:
    """The digests that only one of two digest arrays has: ``n`` is 1 for ``old``'s and -1 for ``new``'s.

    Sketches of both are subtracted and peeled, in twice the size after each failure.
    """

    def attempt(known: Column, size: Column) -> Column:
        return F.coalesce(known, _peel(_subtract(_sketch(_items(old), size), _sketch(_items(new), size)), size))

    sizes = F.array(*[_size(TABLE_CELLS * 2**doubling) for doubling in range(_DOUBLINGS + 1)])
    return F.aggregate(sizes, F.lit(None).cast("array<struct<n:int,key:bigint>>"), attempt)


def likeness(old: Column, new: Column) -> Column:
    """The share of paragraphs, from 0 to 1, that two digest arrays have in common; 1 if both are empty."""
    total = F.size(old) + F.size(new)
    return F.when(total == 0, F.lit(1.0)).otherwise(1 - F.size(differing_paragraphs(old, new)) / total)


def fingerprint(digests: Column) -> Column:
    """A text's sketch as a string: for each cell its count, digests and checks in hexadecimal.

    Equal texts have equal fingerprints.  Texts without a paragraph have that of an empty sketch.
    """
    cells = F.transform(
        _sketch(_items(digests), _size(TABLE_CELLS)),
        lambda c: F.when(c["n"] == 0, F.lit("")).otherwise(
            F.concat_ws(":", F.lower(F.hex(c["n"])), F.lower(F.hex(c["key"])), F.lower(F.hex(c["check"])))
        ),
    )
    return F.array_join(cells, ",")
