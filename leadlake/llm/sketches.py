"""Document fingerprints that show how much of a text has changed.

A text is a set of paragraph digests, kept in an invertible Bloom lookup
table: every digest is mixed into three cells, each holding a count, the
digests and their checks combined by exclusive or.  Taking one text's cells
from another's cancels what both share.  A cell left with a single digest
gives it away, which frees others, until all differing digests are peeled off.
If too many differ for the cells, a larger table is tried.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadlake.llm.rows import let

# Lines longer than this count as several paragraphs.
PARAGRAPH_CHARS = 256
PARAGRAPH = rf"[^\n]{{1,{PARAGRAPH_CHARS}}}\n?|\n"
# Cells of each of the three parts of a table, powers of two: the published one, then those tried if peeling fails.
PARTS = (4, 8, 32, 128)
# Digests are dealt into tables by hash, about so many each, to keep tables small.
TABLE_DIGESTS = 5
PEELING_ROUNDS = 12
# A new hash fails about once in a million times, so that many in a row never do.
SEEDS = 16


def paragraph_digests(text: Column) -> Column:
    """A digest of every paragraph of a text, hashed with the number of equal ones before it, so that copies differ."""

    def numbered(hashes: Column) -> Column:
        firsts = F.filter(F.transform(hashes, lambda h, i: F.when((i == 0) | (h != F.get(hashes, i - 1)), i)), lambda i: i.isNotNull())
        return let(firsts, lambda at: F.flatten(F.transform(at, lambda i, k: F.transform(
            F.slice(hashes, i + 1, F.coalesce(F.get(at, k + 1), F.size(hashes)) - i), lambda h, n: F.xxhash64(h, n)))))

    paragraphs = F.regexp_extract_all(text, F.lit(PARAGRAPH), F.lit(0))
    return let(F.sort_array(F.transform(paragraphs, lambda p: F.xxhash64(p))), numbered)


def _in_cell(digest: Column, cell: Column, part: int) -> Column:
    """Whether a digest is mixed into a cell: one in each third of the table, chosen by other bits each time."""
    return F.call_function("shiftright", digest, cell["shift"]).bitwiseAND(F.lit(part - 1)) == cell["slot"]


def empty_cells(part: int) -> Column:
    """A table of ``3 * part`` cells without digests; a cell knows which bits of a digest lead to it."""
    zero = F.lit(0).cast("long")
    return F.transform(F.sequence(F.lit(0), F.lit(3 * part - 1)), lambda i: F.struct(
        F.lit(0).alias("n"), zero.alias("digests"), zero.alias("checks"), (F.floor(i / part) * 13).cast("int").alias("shift"),
        (i % part).cast("long").alias("slot")))


def cells(digests: Column, part: int, empty: Column | None = None) -> Column:
    """The table of ``3 * part`` cells that holds the digests."""
    return F.transform(empty_cells(part) if empty is None else empty, lambda c: F.aggregate(
        F.filter(digests, lambda d: _in_cell(d, c, part)), c, lambda s, d: _mixed(s, F.lit(1), d)))


def _mixed(cell: Column, n: Column, digest: Column) -> Column:
    return F.struct((cell["n"] + n).alias("n"), cell["digests"].bitwiseXOR(digest).alias("digests"),
                    cell["checks"].bitwiseXOR(F.xxhash64(digest)).alias("checks"), cell["shift"].alias("shift"), cell["slot"].alias("slot"))


def peel(left: Column, right: Column, part: int) -> Column:
    """How many digests two tables differ in, or NULL if the tables are too small to tell."""
    difference = F.zip_with(left, right, lambda a, b: F.struct(
        (a["n"] - b["n"]).alias("n"), a["digests"].bitwiseXOR(b["digests"]).alias("digests"),
        a["checks"].bitwiseXOR(b["checks"]).alias("checks"), a["shift"].alias("shift"), a["slot"].alias("slot")))

    def peeled(state: Column, _: Column) -> Column:
        single = F.filter(state["cells"], lambda c: (F.abs(c["n"]) == 1) & (c["checks"] == F.xxhash64(c["digests"])))
        found = F.array_distinct(F.transform(single, lambda c: F.struct(c["n"].alias("n"), c["digests"].alias("digest"))))
        return let(found, lambda f: F.when(F.size(f) == 0, state).otherwise(F.struct(
            F.transform(state["cells"], lambda c: F.aggregate(f, c, lambda s, x: F.when(
                _in_cell(x["digest"], c, part), _mixed(s, -x["n"], x["digest"])).otherwise(s))).alias("cells"),
            (state["found"] + F.size(f)).alias("found"))))

    start = F.struct(difference.alias("cells"), F.lit(0).alias("found"))
    end = F.aggregate(F.sequence(F.lit(1), F.lit(PEELING_ROUNDS)), start, peeled)
    return let(end, lambda s: F.when(F.forall(s["cells"], lambda c: (c["n"] == 0) & (c["digests"] == 0)), s["found"]))


def sketch(text: Column) -> Column:
    """The paragraph ``digests`` of a text and the ``cells`` of its fingerprint."""
    return let(paragraph_digests(text), lambda d: F.struct(d.alias("digests"), cells(d, PARTS[0]).alias("cells")))


def differing(a: Column, b: Column) -> Column:
    """How many digests only one of two sketched texts has, read from their tables alone.

    The fingerprints are tried first, then larger tables made from the digests.

    If even the largest tables can't be peeled, which takes digests that
    share all their cells, the digests are hashed anew until they part.
    """

    def retried(x: Column, y: Column, empty: Column) -> Column:
        first, *larger = PARTS[1:]
        tries = [peel(cells(x, first, empty), cells(y, first, empty), first)] + [peel(cells(x, p), cells(y, p), p) for p in larger]
        anew = lambda digests, seed: cells(F.transform(digests, lambda d: F.xxhash64(d, seed)), PARTS[-1])
        return F.coalesce(*tries, F.aggregate(F.sequence(F.lit(1), F.lit(SEEDS)), F.lit(None).cast("int"), lambda n, seed: F.coalesce(
            n, peel(anew(x, seed), anew(y, seed), PARTS[-1]))))

    tables = F.ceil(F.greatest(F.size(a["digests"]), F.size(b["digests"]), F.lit(1)) / TABLE_DIGESTS).cast("int")

    def dealt(known: Column) -> Column:
        def placed(digests: Column, side: str) -> Column:
            return F.transform(digests, lambda d: F.struct(F.pmod(F.xxhash64(d, F.lit(3)), known["tables"]).alias("table"),
                                                           F.lit(side).alias("side"), d.alias("digest")))

        # Sorted by table, the digests of each are found by where it begins.
        def counted(all_digests: Column) -> Column:
            begins = F.filter(F.transform(all_digests, lambda d, i: F.when(
                (i == 0) | (d["table"] != F.get(all_digests, i - 1)["table"]), i)), lambda i: i.isNotNull())
            of = lambda digests, side: F.transform(F.filter(digests, lambda d: d["side"] == side), lambda d: d["digest"])
            counts = let(begins, lambda at: F.transform(at, lambda i, k: let(
                F.slice(all_digests, i + 1, F.coalesce(F.get(at, k + 1), F.size(all_digests)) - i),
                lambda mine: retried(of(mine, "a"), of(mine, "b"), known["empty"]))))
            return F.aggregate(counts, F.lit(0), lambda s, n: s + n)

        return let(F.sort_array(F.concat(placed(a["digests"], "a"), placed(b["digests"], "b"))), counted)

    larger = let(F.struct(tables.alias("tables"), empty_cells(PARTS[1]).alias("empty")), dealt)
    return F.coalesce(peel(a["cells"], b["cells"], PARTS[0]), larger)


def likeness(a: Column, b: Column) -> Column:
    """How alike two sketched texts are, from 0 (nothing in common) to 1 (the same paragraphs)."""
    total = F.size(a["digests"]) + F.size(b["digests"])
    return F.when(total == 0, 1.0).otherwise(1 - differing(a, b) / total)


def fingerprint(sketched: Column) -> Column:
    """The smallest table of a sketched text, cell by cell, as hexadecimal text; equal texts have equal fingerprints."""
    shown = F.transform(sketched["cells"], lambda c: F.concat(
        F.lpad(F.hex(c["n"].cast("long")), 4, "0"), F.lpad(F.hex(c["digests"]), 16, "0")))
    return F.lower(F.array_join(shown, ""))


def with_next(docs: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Add ``name``: the ``value`` of the next row by descending ``key``; the last row gets the first row's.

    Rows are dealt into ranges of keys, and each range also gets a copy of the
    row that heads the next one, so one shuffle does.  NULL keys come last;
    equal keys are ordered by a hash of ``value``.
    """
    parts = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    steps = F.array(*[F.lit(i / parts) for i in range(1, parts + 1)])
    found = docs.agg(F.percentile_approx(key, steps, 100 * parts), F.max(key)).first()
    heads = sorted({*(found[0] or []), found[1]} - {None}, reverse=True)
    order = [F.col("_copy"), F.col(key).desc_nulls_last(), F.xxhash64(value)]
    if len(heads) < 2:
        ranged = docs.withColumns({"_range": F.lit(0), "_copy": F.lit(False)})
    else:
        listed = F.lit(heads)
        own = F.when(F.col(key).isNull(), len(heads) - 1).otherwise(F.size(F.filter(listed, lambda h: h >= F.col(key))) - 1)
        above = F.pmod(F.col("_own") - 1, F.lit(len(heads)))
        place = lambda at, copy: F.struct(at.cast("int").alias("_range"), F.lit(copy).alias("_copy"))
        places = F.when(F.col(key).isin(heads), F.array(place(F.col("_own"), False), place(above, True))) \
            .otherwise(F.array(place(F.col("_own"), False)))
        ranged = docs.withColumn("_own", own).select(*docs.columns, F.inline(places))
    window = Window.partitionBy("_range").orderBy(*order)
    following = F.lead(value).over(window)
    if len(heads) < 2:
        following = F.coalesce(following, F.first(value).over(window))
    return ranged.withColumn(name, following).where(~F.col("_copy")).drop("_range", "_copy")
