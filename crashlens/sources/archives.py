"""Crash tables from delivered zip archives.

Deliveries arrive as zip files, each holding one CSV member per crash table
(``Data/Units_use.csv`` and so on), listed one row per file the way Spark's
``binaryFile`` source reads them: ``path``, ``modificationTime``, ``length``,
``content``.  Spark has no zip codec, so unpacking is the one step done in
Python: ``mapInArrow`` unzips the members on the executors and cuts their text
into pieces that end where a record ends.  The pieces are spread over tasks and
parsed there with Python's C ``csv`` tokenizer, so one large member does not keep
one task busy.  A task takes them one at a time, however many it has.  Everything after that (accepting or rejecting records, typing
columns, counting, reporting) is ordinary DataFrame work.

The unpacked rows ("staged records") have one of three kinds:

* ``archive``: one per input file, with ``readable`` false when the content
  does not open as a zip archive;
* ``member``: one per expected member of a readable archive, present or not,
  with ``readable`` false when it is there but cannot be decompressed;
* ``record``: one per CSV record after the header line of an expected member,
  with its 1-based starting ``line_number``, its field count, the header's
  field count and its fields aligned by header name to the table's declared
  columns (empty fields as NULL).

On their way they include a fourth, ``piece``: text of a member that starts at
``line_number``, with the header's names in ``fields``.

A record is accepted when its field count equals the header's and its
``CRASH_ID`` field is an integer; a repeated header line or a record cut
short is rejected.  The raw text of a record is kept only when it might be
rejected, so accepted records are not carried twice.  ``stage_archives``
writes the staged records partitioned by crash table.
"""

from __future__ import annotations

import csv
import io
import itertools
import sys
import zipfile
import zlib
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from crashlens.schema import ARCHIVE_MEMBERS, ARCHIVES, TABLE_SCHEMAS

STAGED_SCHEMA = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modificationTime", TimestampType(), True),
        StructField("kind", StringType(), False),
        StructField("member", StringType(), True),
        StructField("readable", BooleanType(), True),
        StructField("line_number", LongType(), True),
        StructField("line", StringType(), True),
        StructField("n_fields", IntegerType(), True),
        StructField("header_fields", IntegerType(), True),
        StructField("fields", ArrayType(StringType(), True), True),
    ]
)

_BATCH_ROWS = 8192
_BATCH_CHARS = 8 << 20
_CHUNK = 1 << 20
_LONGEST_FIELD = 2**31 - 1
# Errors that mean an archive cannot be read as a zip file (TypeError: no
# content at all).
_UNREADABLE = (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError, OSError, ValueError, TypeError)


def _arrow_schema():
    import pyarrow as pa

    return pa.schema(
        [
            ("path", pa.string()),
            ("modificationTime", pa.timestamp("us", tz="UTC")),
            ("kind", pa.string()),
            ("member", pa.string()),
            ("readable", pa.bool_()),
            ("line_number", pa.int64()),
            ("line", pa.string()),
            ("n_fields", pa.int32()),
            ("header_fields", pa.int32()),
            ("fields", pa.list_(pa.string())),
        ]
    )


class _Rows:
    """Column buffers flushed to Arrow record batches."""

    NAMES = ("path", "modificationTime", "kind", "member", "readable", "line_number", "line", "n_fields", "header_fields", "fields")

    def __init__(self):
        self.schema = _arrow_schema()
        self.cols = {n: [] for n in self.NAMES}
        self.chars = 0

    def add(self, *values) -> None:
        for n, v in zip(self.NAMES, values):
            self.cols[n].append(v)
        self.chars += len(values[6] or "")

    def __len__(self) -> int:
        return len(self.cols["path"])

    def full(self) -> bool:
        """Flush at _BATCH_ROWS rows or about _BATCH_CHARS characters of text."""
        return len(self) >= _BATCH_ROWS or self.chars >= _BATCH_CHARS

    def flush(self):
        import pyarrow as pa

        batch = pa.RecordBatch.from_arrays(
            [pa.array(self.cols[f.name], type=f.type) for f in self.schema], schema=self.schema
        )
        self.cols = {n: [] for n in self.NAMES}
        self.chars = 0
        return batch


def _plain_integer(text: str) -> bool:
    """Digits only, at most 18 of them: certainly a valid bigint."""
    return 0 < len(text) <= 18 and text.isascii() and text.isdigit()


def _member_intact(zf: zipfile.ZipFile, name: str) -> bool:
    """Read a member to its end, so that a corrupt one fails its CRC check."""
    try:
        with zf.open(name) as raw:
            while raw.read(_CHUNK):
                pass
    except _UNREADABLE:
        return False
    return True


def _strip_line_end(text: str) -> str:
    return text[:-2] if text.endswith("\r\n") else text.removesuffix("\n")


def _fields(text: str) -> list[str]:
    """The fields of one record's text.

    A carriage return ends a line only before a line feed.  The tokenizer takes
    it for a line end everywhere, so others are replaced while it runs.
    """
    text = _strip_line_end(text)
    if "\r" not in text:
        return next(csv.reader(io.StringIO(text, newline="\n")), [])
    stand_in = next(c for c in map(chr, range(0xE000, 0xF900)) if c not in text)
    lines = io.StringIO(text.replace("\r", stand_in), newline="\n")
    return [x.replace(stand_in, "\r") for x in next(csv.reader(lines), [])]


def _record_texts(lines: Iterator[str]) -> Iterator[tuple[int, str]]:
    """The text of each record and how many lines it has.

    A line without a quote is a record.  Where a quoted field may run on, the
    tokenizer says how many lines belong to the record.
    """
    taken: list[str] = []

    def tracked() -> Iterator[str]:
        for line in lines:
            taken.append(line)
            # Only line feeds matter here; a carriage return would stop the tokenizer.
            yield line.replace("\r", " ")

    for line in lines:
        if '"' in line:
            taken.append(line)
            next(csv.reader(itertools.chain([line.replace("\r", " ")], tracked())), None)
            yield len(taken), "".join(taken)
            taken.clear()
        else:
            yield 1, line


def _parse(text: str, header: list[str], first_line: int, columns: Sequence[str]):
    """Yield (line_number, raw text or None, n_fields, header_fields, aligned
    fields) for the records in ``text``, the first starting at ``first_line``."""
    index: dict[str, int] = {}
    for i, h in enumerate(header):
        index.setdefault(h, i)
    positions = [index.get(c) for c in columns]
    key_pos = index.get(columns[0])
    width = len(header)
    line_no = first_line
    for n_lines, record in _record_texts(io.StringIO(text, newline="\n")):
        start, line_no = line_no, line_no + n_lines
        fields = _fields(record)
        if not fields:
            continue
        n = len(fields)
        key = fields[key_pos] if key_pos is not None and key_pos < n else ""
        doubtful = n != width or not _plain_integer(key)
        aligned = [(fields[p] or None) if p is not None and p < n else None for p in positions]
        yield start, _strip_line_end(record) if doubtful else None, n, width, aligned


def _pieces(records: Iterator[tuple[int, str]], first_line: int, piece_chars: int) -> Iterator[tuple[int, str]]:
    """Whole records joined to pieces of about ``piece_chars`` characters, each
    with the line it starts at."""
    held: list[str] = []
    size, start, line_no = 0, first_line, first_line
    for n_lines, record in records:
        held.append(record)
        size += len(record)
        line_no += n_lines
        if size >= piece_chars:
            yield start, "".join(held)
            held, size, start = [], 0, line_no
    if held:
        yield start, "".join(held)


def _unpack_archive(rows: _Rows, path: str, mtime, content, members: Sequence[str], piece_chars: int):
    """``content`` is the archive's Arrow buffer, read in place (no copy)."""
    import pyarrow as pa

    try:
        zf = zipfile.ZipFile(pa.BufferReader(content))
        names = set(zf.namelist())
    except _UNREADABLE:
        rows.add(path, mtime, "archive", None, False, None, None, None, None, None)
        return
    rows.add(path, mtime, "archive", None, True, None, None, None, None, None)
    for m in members:
        intact = m not in names or _member_intact(zf, m)
        rows.add(path, mtime, "member", m, intact, None, None, None, None, None)
        if m not in names or not intact:
            continue
        with io.TextIOWrapper(zf.open(m), encoding="utf-8-sig", errors="replace", newline="\n") as lines:
            records = _record_texts(lines)
            used, head = next(records, (0, ""))
            header = _fields(head)
            for start, piece in _pieces(records, used + 1, piece_chars) if header else ():
                rows.add(path, mtime, "piece", m, True, start, piece, None, len(header), header)
                if rows.full():
                    yield rows.flush()


def _unpacker(members: Sequence[str], piece_chars: int):
    def unpack(batches: Iterator) -> Iterator:
        csv.field_size_limit(_LONGEST_FIELD)
        rows = _Rows()
        for batch in batches:
            paths = batch.column("path").to_pylist()
            mtimes = batch.column("modificationTime").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                content = contents[i].as_buffer()
                yield from _unpack_archive(rows, path, mtimes[i], content, members, piece_chars)
                del content
                if rows.full():
                    yield rows.flush()
        if len(rows):
            yield rows.flush()

    return unpack


def _piece_parser(members: dict[str, list[str]]):
    """Turn a piece into its records; other rows pass through."""

    def parse(piece):
        import pyarrow as pa

        csv.field_size_limit(_LONGEST_FIELD)
        rows, done = _Rows(), []
        for row in zip(*(piece.column(n).to_pylist() for n in _Rows.NAMES), strict=True):
            path, mtime, kind, member, _, line_number, text, _, _, header = row
            if kind != "piece":
                rows.add(*row)
                continue
            for start, raw_text, n, width, aligned in _parse(text, header, line_number, members[member]):
                rows.add(path, mtime, "record", member, True, start, raw_text, n, width, aligned)
                if rows.full():
                    done.append(rows.flush())
        return pa.Table.from_batches([*done, rows.flush()])

    return parse


def _members(tables: Sequence[str]) -> dict[str, list[str]]:
    from pyspark import cloudpickle

    # Ship this module's code with the tasks, so executors need no install.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return {ARCHIVE_MEMBERS[t]: TABLE_SCHEMAS[t].fieldNames() for t in tables}


PIECE_CHARS = 4 << 20


def unpack_archives(
    archives: DataFrame, tables: Sequence[str] = tuple(ARCHIVE_MEMBERS), piece_chars: int = PIECE_CHARS
) -> DataFrame:
    """Staged records of the members feeding ``tables`` (see module docstring).

    A partition of the unzipping step holds at most
    ``spark.sql.files.maxPartitionBytes`` of archives (one archive if it is
    bigger).  Text is much larger than its archive, so a parsing task is handed each
    piece on its own: a batch of rows could hold all the text that the task has.
    """
    members = _members(tables)
    source = archives.select("path", "modificationTime", "content")
    pieces = source.mapInArrow(_unpacker(list(members), piece_chars), STAGED_SCHEMA)
    return pieces.groupBy("path", "member", "line_number").applyInArrow(_piece_parser(members), STAGED_SCHEMA)


# Partition column of staged tables: the crash table a record
# belongs to, or ``_status`` for archive and member rows.
PART = "part"
_STATUS = "_status"


def _part() -> Column:
    by_member = F.lit(None).cast("string")
    for table, member in ARCHIVE_MEMBERS.items():
        by_member = F.when(F.col("member") == member, F.lit(table)).otherwise(by_member)
    return F.when((F.col("kind") == "record"), by_member).otherwise(F.lit(_STATUS))


def stage_archives(
    archives: DataFrame, path: str, tables: Sequence[str] = tuple(ARCHIVE_MEMBERS), piece_chars: int = PIECE_CHARS
) -> DataFrame:
    """Unpack once and write the staged records as Parquet under ``path``.

    They are partitioned by crash table, so deriving one table reads only its own
    records.  Every table, reject list and report is derived from the written
    copy, so the Python unpacking runs once per archive and a lost executor
    re-reads Parquet instead of unzipping again.
    """
    unpacked = unpack_archives(archives, tables, piece_chars)
    unpacked.withColumn(PART, _part()).write.mode("overwrite").partitionBy(PART).parquet(path)
    schema = StructType(STAGED_SCHEMA.fields + [StructField(PART, StringType(), True)])
    return archives.sparkSession.read.schema(schema).parquet(path)


# ------------------------------------------------------------ derived views


def accepted_record() -> Column:
    """A staged record is accepted when it has as many fields as its header
    and its ``CRASH_ID`` (the first declared column) is an integer."""
    return (F.col("n_fields") == F.col("header_fields")) & F.col("fields")[0].try_cast("bigint").isNotNull()


def member_records(staged: DataFrame, table: str) -> DataFrame:
    """Record rows of ``table``'s member with an ``accepted`` flag.  On
    staged tables partitioned by crash table only that partition is read."""
    if PART in staged.columns:
        staged = staged.where(F.col(PART) == table)
    return staged.where((F.col("kind") == "record") & (F.col("member") == ARCHIVE_MEMBERS[table])).withColumn(
        "accepted", accepted_record()
    )


def typed_table(staged: DataFrame, table: str, with_source: bool = True, with_time: bool = False) -> DataFrame:
    """Accepted records of ``table`` with its declared column types.

    Integer columns that are not base-10 integers in range become NULL; text
    is kept exactly.  ``source_path`` is the archive's path.
    """
    schema = TABLE_SCHEMAS[table]
    recs = member_records(staged, table).where(F.col("accepted"))
    cols = []
    for i, f in enumerate(schema.fields):
        value = F.col("fields")[i]
        cols.append((value if isinstance(f.dataType, StringType) else value.try_cast(f.dataType)).alias(f.name))
    extra = [F.col("path").alias("source_path")] if with_source else []
    if with_time:
        extra.append(F.col("modificationTime"))
    return recs.select(*extra, *cols)


def rejected_records(staged: DataFrame, tables: Sequence[str] = tuple(ARCHIVE_MEMBERS)) -> DataFrame:
    """Every rejected record: archive path, member, starting line, raw text."""
    members = [ARCHIVE_MEMBERS[t] for t in tables]
    if PART in staged.columns:
        staged = staged.where(F.col(PART).isin(list(tables)))
    recs = staged.where((F.col("kind") == "record") & F.col("member").isin(members))
    return recs.where(~accepted_record()).select("path", "member", "line_number", "line")


def archive_status(staged: DataFrame) -> DataFrame:
    """One row per archive: path, arrival time, whether it could be read."""
    if PART in staged.columns:
        staged = staged.where(F.col(PART) == _STATUS)
    return staged.where(F.col("kind") == "archive").select("path", "modificationTime", "readable")


def unreadable_archives(staged: DataFrame) -> DataFrame:
    """Archives that are not zip files (``member`` NULL), and members of others
    that cannot be decompressed."""
    if PART in staged.columns:
        staged = staged.where(F.col(PART) == _STATUS)
    return staged.where(~F.col("readable")).select("path", "modificationTime", "member")


def load_report(staged: DataFrame) -> DataFrame:
    """Per readable archive and expected member: accepted and rejected record
    counts (0 for an absent member); one row with NULL counts per unreadable
    archive.  Computed by one grouped sum over the staged rows, no join."""
    accepted = accepted_record()
    is_record = F.col("kind") == "record"
    readable = staged.where(F.col("kind").isin("member", "record")).groupBy("path", "member").agg(
        F.sum(F.when(is_record & accepted, 1).otherwise(0)).cast("bigint").alias("records"),
        F.sum(F.when(is_record & ~accepted, 1).otherwise(0)).cast("bigint").alias("rejected"),
    )
    readable = readable.select("path", "member", F.lit(True).alias("readable"), "records", "rejected")
    unreadable = archive_status(staged).where(~F.col("readable")).select(
        "path",
        F.lit(None).cast("string").alias("member"),
        F.lit(False).alias("readable"),
        F.lit(None).cast("bigint").alias("records"),
        F.lit(None).cast("bigint").alias("rejected"),
    )
    return readable.unionByName(unreadable)


def read_archives(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Archive listing from a Parquet copy, or straight from a folder of zip
    files with ``fmt="binaryFile"``."""
    if fmt == "binaryFile":
        return spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path)
    return spark.read.schema(ARCHIVES).format(fmt).load(path)
