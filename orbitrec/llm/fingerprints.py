"""Document fingerprints that estimate how much of one text another contains.

A fingerprint keeps every hash of five consecutive words that lies below a
fixed fraction of the hash range. So fingerprints of texts of any lengths hold
the same hashes for what the texts share, and those of parts merge into that of
the whole. A text with few hashes keeps them all, as a fraction of them would
say little; against a longer one only those below the fraction count.

Everything here is built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orbitrec.llm.id_ranges import range_number, range_starts
from orbitrec.session import cut_lineage

SHINGLE_WORDS = 5
FRACTION_BITS = 3  # hashes in the lowest 1/8 of the range are kept
FEW = 128  # up to so many distinct hashes, all are kept

_BOUND = -(2**63) + 2 ** (64 - FRACTION_BITS)


def with_fingerprint(texts: DataFrame, text: str, name: str) -> DataFrame:
    """Add column ``name``, a struct of sorted ``hashes`` and whether it has all of them.

    Letters count as lower case and any white space separates words. A text of
    fewer than five words has one hash; a null text or one without words none.
    """
    words, runs = f"_{name}_words", f"_{name}_runs"
    run = ", ".join(f"{words}[i + {k}]" for k in range(SHINGLE_WORDS))
    return (
        texts.withColumn(
            words,
            F.expr(f"transform(array_remove(split(lower(coalesce({text}, '')), '\\\\s+'), ''), w -> xxhash64(w))"),
        )
        .withColumn(
            runs,
            F.expr(
                f"""array_distinct(case
                    when size({words}) >= {SHINGLE_WORDS}
                    then transform(sequence(0, size({words}) - {SHINGLE_WORDS}), i -> xxhash64({run}))
                    when size({words}) > 0 then array(xxhash64({words}))
                    else cast(array() as array<bigint>) end)"""
            ),
        )
        .withColumn(
            name,
            F.expr(
                f"""named_struct(
                    'hashes', array_sort(if(size({runs}) <= {FEW}, {runs}, filter({runs}, h -> h < {_BOUND}))),
                    'complete', size({runs}) <= {FEW})"""
            ),
        )
        .drop(words, runs)
    )


def _comparable(one: str, other: str) -> str:
    return f"if({one}.complete and not {other}.complete, filter({one}.hashes, h -> h < {_BOUND}), {one}.hashes)"


def likeness(one: str, other: str) -> Column:
    """Estimated share of common word runs among all of two fingerprints, 0 to 1."""
    a, b = _comparable(one, other), _comparable(other, one)
    return F.expr(
        f"""if(size({a}) + size({b}) = 0, cast({one} = {other} as double),
            size(array_intersect({a}, {b})) / size(array_union({a}, {b})))"""
    )


def containment(part: str, whole: str) -> Column:
    """Estimated share of the first fingerprint's word runs that the second has, 0 to 1."""
    a, b = _comparable(part, whole), _comparable(whole, part)
    return F.expr(f"if(size({a}) = 0, cast({part} = {whole} as double), size(array_intersect({a}, {b})) / size({a}))")


def merged(one: str, other: str) -> Column:
    """Fingerprint of two parts together, without the runs across their border."""
    return F.expr(
        f"""named_struct(
            'hashes', array_sort(array_union({_comparable(one, other)}, {_comparable(other, one)})),
            'complete', {one}.complete and {other}.complete)"""
    )


def spelled(name: str) -> Column:
    """A fingerprint as a string: equal for equal texts."""
    digits = f"array_join(transform({name}.hashes, h -> lower(hex(h))), ' ')"
    return F.expr(f"concat(if({name}.complete, 'all ', '1/{2**FRACTION_BITS} '), {digits})")


def with_next(rows: DataFrame, columns: dict[str, str], block_rows: int = 1024) -> DataFrame:
    """Add columns of the row with the next smaller ``doc_id``, under the names given.

    After the smallest id comes the largest. Rows are ordered in blocks of
    neighbouring ids, and each block also gets the first row of the one after
    it, so that no task orders the whole table. Rows without an id are left out.
    """
    rows = rows.where("doc_id is not null")
    high = rows.agg(F.max("doc_id")).first()[0]
    block = range_number(range_starts(rows, block_rows))
    # One short row for each block: the first id of the block after it.
    after = F.lead("first", 1, high).over(Window.orderBy(F.desc("block")))
    firsts = rows.groupBy(block.alias("block")).agg(F.max("doc_id").alias("first"))
    ends = cut_lineage(firsts.select(F.col("block").alias("_also"), after.alias("_first")), "block-ends")
    places = F.expr("if(_also is null, array(_block), array(_block, _also))")
    every = (
        rows.withColumn("_block", block)
        .join(ends, F.col("doc_id") == F.col("_first"), "left")
        .select(*rows.columns, F.posexplode(places).alias("_end", "_block"))
    )
    order = Window.partitionBy("_block").orderBy("_end", F.desc("doc_id"))
    # Plain columns, so that nothing is sent twice.
    following = every.withColumns({name: F.lead(column).over(order) for name, column in columns.items()})
    return following.where("_end = 0").drop("_block", "_end")
