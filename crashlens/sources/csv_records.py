"""Large CSV files read by many tasks, with line breaks inside quotes intact.

A task that starts in the middle of a file cannot tell whether it starts inside a
quoted field.  So the file is read as lines, in blocks, and twice.  First each
block reports where it would end, inside or outside quotes, from either start;
from these two answers per block follows where every block really starts.  Then
each block joins its lines to records.  Only the lines of records that run over
a block's end are gathered across blocks, for which just the blocks on both sides
of such an end are read once more.  The records' text is parsed by Spark's
own CSV parser.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Applied to a line whose doubled quotes were taken out.  ``_OPEN`` matches the rest
# of a line from the start of a field on if the line ends inside quotes.  Text after
# a closing quote belongs to its field.  Quantifiers never give back what they took,
# so long lines cost no stack and no second look.
_OPEN = r'(?:(?:"[^"]*+"[^,]*+|[^",][^,]*+)?+,)*+"[^"]*+'
ENDS_INSIDE_FROM_OUTSIDE = rf"\A{_OPEN}\z"
ENDS_INSIDE_FROM_INSIDE = rf'\A[^"]*+(?:"[^,]*+,{_OPEN})?+\z'

_PART_SCHEMA = "file string, block bigint, begins boolean, whole boolean, first boolean, value string"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """``file, block, value`` of each line, with where it ends if it starts outside
    (``out``) or inside (``ins``) quotes: true for inside."""
    bare = F.replace("value", F.lit('""'), F.lit(""))
    # Most lines have no quote and end as they start, which is much cheaper to see.
    quoted = F.contains(bare, F.lit('"'))
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        "value",
        (quoted & bare.rlike(ENDS_INSIDE_FROM_OUTSIDE)).alias("out"),
        (~quoted | bare.rlike(ENDS_INSIDE_FROM_INSIDE)).alias("ins"),
    )


def _ends_inside(out, ins, inside: bool):
    """Whether each line ends inside quotes, if the first starts as ``inside`` says.

    A line either ends in the same state from both starts, or keeps the state it
    starts in, or turns it over.  So a line's state is that of the last line of the
    first kind, turned over as often as lines of the third kind follow it.
    """
    import numpy as np

    turns = np.cumsum(out & ~ins) % 2 == 1
    known = np.maximum.accumulate(np.where(out == ins, np.arange(len(out)), -1))
    return np.where(known < 0, inside, out[known] ^ turns[known]) ^ turns


def _runs(batch) -> Iterator[tuple[str, int, object]]:
    """The rows of each block in a batch; a block's rows come one after the other."""
    import numpy as np

    file, block = batch.column("file").dictionary_encode(), batch.column("block").to_numpy()
    codes = file.indices.to_numpy()
    cuts = np.flatnonzero((np.diff(codes) != 0) | (np.diff(block) != 0)) + 1
    for low, high in zip([0, *cuts.tolist()], [*cuts.tolist(), len(block)], strict=True):
        if high > low:
            yield file[low].as_py(), int(block[low]), batch.slice(low, high - low)


def _flags(rows, name: str):
    return rows.column(name).to_numpy(zero_copy_only=False).astype(bool)


def _block_ends(batches: Iterator) -> Iterator:
    """Per block, where it ends from either start."""
    import pyarrow as pa

    def row(at, ends):
        return pa.RecordBatch.from_pydict({"file": [at[0]], "block": [at[1]], "out": [ends[0]], "ins": [ends[1]]})

    held, ends = None, (False, True)
    for batch in batches:
        for file, block, rows in _runs(batch):
            if held != (file, block):
                if held:
                    yield row(held, ends)
                held, ends = (file, block), (False, True)
            ends = tuple(bool(_ends_inside(_flags(rows, "out"), _flags(rows, "ins"), start)[-1]) for start in ends)
    if held:
        yield row(held, ends)


def _cut_blocks(lines: DataFrame) -> DataFrame:
    """The blocks that start or end inside a quoted field; ``inside`` tells whether they start so."""
    ends = lines.select("file", "block", "out", "ins").mapInArrow(_block_ends, "file string, block bigint, out boolean, ins boolean")
    # The same rule as for lines, over the blocks before each one.
    so_far = Window.partitionBy("file").orderBy("block")
    turns = F.sum((F.col("out") & ~F.col("ins")).cast("int")).over(so_far) % 2 == 1
    ends = ends.withColumn("turns", turns)
    known = F.last(F.when(F.col("out") == F.col("ins"), F.col("out") != F.col("turns")), ignorenulls=True).over(so_far)
    after = F.coalesce(known, F.lit(False)) != F.col("turns")
    started = ends.withColumn("after", after).withColumn("inside", F.lag("after", 1, False).over(so_far))
    return started.where("inside or after").select("file", "block", "inside")


def _records(batches: Iterator) -> Iterator:
    """Join the lines of each block to records.

    A record that another block ends or began comes out as a part (``whole``
    false).  ``begins`` tells the first part from later ones, and ``first`` marks
    a file's first record.
    """
    import numpy as np
    import pyarrow as pa
    import pyarrow.compute as pc

    def rows(at, values, begins, whole, first):
        n = len(values)
        columns = [pa.array([at[0]] * n), pa.array([at[1]] * n, pa.int64()), *(pa.array(x, pa.bool_()) for x in (begins, whole, first)), values]
        return pa.RecordBatch.from_arrays(columns, names=["file", "block", "begins", "whole", "first", "value"])

    def joined(lines: list[str]) -> pa.Array:
        return pa.array(["\n".join(lines)], pa.string())

    # Lines of the record that is open, whether it began here, and whether the file's first record is still to come.
    held, inside, lines, begun, fresh = None, False, [], True, False

    for batch in batches:
        for file, block, run in _runs(batch):
            if held != (file, block):
                if lines:
                    yield rows(held, joined(lines), [begun], [False], [fresh and begun])
                held, inside = (file, block), bool(run.column("inside")[0].as_py())
                lines, begun, fresh = [], not inside, block == 0
            ends = _ends_inside(_flags(run, "out"), _flags(run, "ins"), inside)
            values, closed = run.column("value"), np.flatnonzero(~ends)
            inside = bool(ends[-1])
            if not len(closed):
                lines += values.to_pylist()
                continue
            at = 0
            if lines or not begun:
                # The first record to close here began earlier.
                at = int(closed[0]) + 1
                lines += values.slice(0, at).to_pylist()
                yield rows(held, joined(lines), [begun], [begun], [fresh and begun])
                fresh, lines, begun, closed = fresh and not begun, [], True, closed[1:]
            if len(closed):
                offsets = np.append(at, closed + 1).astype(np.int32)
                texts = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), values), "\n")
                texts = texts.filter(pc.invert(pc.is_in(texts, pa.array(["", "\r"]))))
                if len(texts):
                    first = np.zeros(len(texts), bool)
                    first[0] = fresh
                    fresh = False
                    yield rows(held, texts, np.ones(len(texts), bool), np.ones(len(texts), bool), first)
                at = int(closed[-1]) + 1
            lines = values.slice(at).to_pylist()
    if lines:
        yield rows(held, joined(lines), [begun], [False], [fresh and begun])


def csv_record_texts(spark: SparkSession, path: str) -> DataFrame:
    """``value``: the text of each record but the header, of one file or a folder.

    Empty lines are no records.  A line ends in LF or CRLF.
    """
    from pyspark import cloudpickle

    # Ship this module's code with the tasks, so executors need no install.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    lines = _lines(spark, path)
    # At most one small row per block, a millionth of the file at the usual 128 MB.
    cut_blocks = F.broadcast(_cut_blocks(lines))

    def parts(how: str) -> DataFrame:
        started = lines.join(cut_blocks, ["file", "block"], how)
        started = started.select("file", "block", "value", "out", "ins", F.coalesce("inside", F.lit(False)).alias("inside"))
        return started.mapInArrow(_records, _PART_SCHEMA)

    whole = parts("left").where("whole and not first").select("value")
    # What a block leaves open is continued by the next ones until one closes it.
    order = Window.partitionBy("file").orderBy("block", "begins")
    number = F.sum(F.col("begins").cast("int")).over(order)
    cut = parts("inner").where("not whole").withColumn("number", number).groupBy("file", "number")
    cut = cut.agg(F.sort_array(F.collect_list(F.struct("block", "begins", "value"))).alias("parts"), F.max("first").alias("first"))
    return whole.union(cut.where("not first").select(F.array_join(F.transform("parts", lambda x: x["value"]), "\n")))


def parse_records(records: DataFrame, names: list[str], options: dict[str, object]) -> DataFrame:
    """The fields of each record's text, as text columns called ``names``."""
    quoted = ", ".join(f"`{x.replace('`', '``')}` string" for x in names)
    text: Column = F.regexp_replace("value", r"\r\z", "")
    return records.select(F.from_csv(text, quoted, {k: str(v) for k, v in options.items()}).alias("record")).select("record.*")
