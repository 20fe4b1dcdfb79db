"""Applying delivered archives to the crash tables.

Corrections arrive as whole crashes: when a crash appears in a delivery, the
rows of its latest delivery replace every earlier row of that crash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.joins import salted_join
from crashlens.schema import ARCHIVE_MEMBERS, TABLE_SCHEMAS
from crashlens.sources.archives import accepted_record

KEY = "CRASH_ID"


def latest_delivery(records: DataFrame) -> DataFrame:
    """Per delivered crash, the archive of its latest delivery: greatest
    ``modificationTime``, ties to the greater path.  One grouped max of a
    (time, path) struct, partially aggregated before the shuffle."""
    latest = records.groupBy(KEY).agg(F.max(F.struct("modificationTime", "source_path")).alias("_latest"))
    return latest.select(KEY, F.col("_latest.source_path").alias("source_path"))


def merge_deliveries(table: DataFrame, records: DataFrame, columns: list[str], latest: DataFrame | None = None) -> DataFrame:
    """``table`` with every delivered crash replaced by its latest delivery.

    ``records`` are accepted archive records with ``source_path`` and
    ``modificationTime``.  Undelivered crashes keep their rows, repeats
    included.  Applying the same deliveries again changes nothing, and the
    order of deliveries does not matter, because only the latest counts.
    Both joins against the one-row-per-crash ``latest`` are salted, so a crash
    holding a large share of the table or the deliveries is spread over tasks.

    What counts as delivered follows from ``records`` themselves, or from
    ``latest`` (as ``latest_delivery`` returns it) where another table decides.
    """
    latest = (latest_delivery(records) if latest is None else latest).select(KEY, F.col("source_path").alias("_latest"))
    # ``latest`` has one row per crash, so these joins never multiply rows;
    # salting spreads a crash that holds a large share of all rows.
    chosen = salted_join(records, latest, KEY).where(F.col("source_path") == F.col("_latest")).select(*columns)
    kept = salted_join(table, latest, KEY, how="left").where(F.col("_latest").isNull()).select(*columns)
    return kept.unionByName(chosen)


def merge_unit_deliveries(units: DataFrame, unit_records: DataFrame) -> DataFrame:
    return merge_deliveries(units, unit_records, TABLE_SCHEMAS["units"].fieldNames())


def version_history(table: DataFrame, records: DataFrame) -> DataFrame:
    """Every version of each crash's rows, with the time it was valid.

    A crash's rows in ``table`` are its first version, without ``source_path`` and
    ``valid_from``; each archive that delivers the crash is a further one, valid
    from the archive's arrival (ties by path) until the next version.  ``valid_to``
    is NULL for the last version.  Repeated rows are kept.

    Delivered rows meet their version by crash and archive, so a crash that many
    archives correct is spread over tasks; the rows of ``table`` are salted.
    """
    deliveries = records.select(KEY, "source_path", "modificationTime").distinct()
    following = F.lead("modificationTime").over(Window.partitionBy(KEY).orderBy("modificationTime", "source_path"))
    versions = deliveries.select(KEY, "source_path", following.alias("valid_to"))
    columns = [*table.columns, "source_path", "valid_from", "valid_to"]
    # One row per crash and archive: too many to hold in one place, however small on disk.
    delivered = records.withColumnRenamed("modificationTime", "valid_from").join(versions.hint("merge"), [KEY, "source_path"])
    first = deliveries.groupBy(KEY).agg(F.min("modificationTime").alias("valid_to"))
    original = salted_join(table, first, KEY, how="left").withColumns(
        {"source_path": F.lit(None).cast("string"), "valid_from": F.lit(None).cast("timestamp")}
    )
    return original.select(columns).unionByName(delivered.select(columns))


def casualty_history(table: DataFrame, records: DataFrame) -> DataFrame:
    """Injuries plus deaths per make, with the periods in which each total stood.

    Each version of a crash adds its rows when it becomes valid and takes them
    back when the next one does.  These changes are summed per make and moment, and
    running sums give the totals, so no moment's table is ever built.  A period
    begins where a make gets or loses its last row, or its total changes; a total
    without any known value is NULL.
    """
    versions = version_history(table, records)
    value = F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")
    ends = F.when(F.col("valid_to").isNull(), F.array(F.lit(1))).otherwise(F.array(F.lit(1), F.lit(-1)))
    changes = versions.select("VEH_MAKE_ID", value.cast("bigint").alias("value"), "valid_from", "valid_to", F.explode(ends).alias("sign"))
    changes = changes.withColumn("moment", F.when(F.col("sign") == 1, F.col("valid_from")).otherwise(F.col("valid_to")))
    known = F.when(F.col("value").isNotNull(), F.col("sign")).otherwise(0)
    steps = changes.groupBy("VEH_MAKE_ID", "moment").agg(
        F.sum("sign").alias("rows"), F.sum(known).alias("known"), F.sum(F.coalesce(F.col("value"), F.lit(0)) * F.col("sign")).alias("value")
    )
    in_time = Window.partitionBy("VEH_MAKE_ID").orderBy("moment")
    so_far = in_time.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = steps.select("VEH_MAKE_ID", "moment", *(F.sum(x).over(so_far).alias(x) for x in ("rows", "known", "value")))
    state = F.struct((F.col("rows") > 0).alias("there"), F.when(F.col("known") > 0, F.col("value")).alias("total"))
    periods = totals.select("VEH_MAKE_ID", "moment", state.alias("state"))
    periods = periods.withColumn("before", F.lag("state").over(in_time)).where(~F.col("state").eqNullSafe(F.col("before")))
    periods = periods.withColumn("valid_to", F.lead("moment").over(in_time)).where("state.there")
    return periods.select("VEH_MAKE_ID", F.col("moment").alias("valid_from"), "valid_to", F.col("state.total").alias("TOT_INJRY_DEATH_CNT_AGG"))


def delivery_changes(units: DataFrame, name: str, table: DataFrame, unit_records: DataFrame, records: DataFrame) -> DataFrame:
    """Which values of ``table`` (called ``name``) each delivery changed.

    A delivery is compared with the crash's rows before it: those of the delivery
    before, or of ``table`` for the first.  Crashes that ``units`` lacks are new at
    their first delivery, which is left out.  Records are told apart by unit and
    person number.  One row per record and column whose distinct values differ,
    with both sets of values as text, in order, NULL first; a missing record has
    none.

    Every row goes to the delivery that it belongs to as new and to the next one as
    old, so each record's two sides meet in one grouping, and a crash with very many
    rows is spread by record.
    """
    numbers = ["UNIT_NBR", *(["PRSN_NBR"] if "PRSN_NBR" in table.columns else [])]
    others = [c for c in table.columns if c not in (KEY, *numbers)]
    in_order = Window.partitionBy(KEY).orderBy("modificationTime", "source_path")
    deliveries = unit_records.select(KEY, "source_path", "modificationTime").distinct()
    deliveries = deliveries.select(KEY, "source_path", F.lead("source_path").over(in_order).alias("next"), F.row_number().over(in_order).alias("turn"))
    known = units.select(KEY).distinct().withColumn("known", F.lit(True))
    deliveries = deliveries.join(known, KEY, "left").withColumn("known", (F.col("turn") > 1) | F.col("known").isNotNull())

    def long(rows: DataFrame, archive: str, new: bool) -> DataFrame:
        """A row per value, filed under the archive that it is compared for."""
        values = F.explode(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in others)))
        return rows.where(F.col(archive).isNotNull()).select(F.col(archive).alias("source_path"), KEY, *numbers, values.alias("v"), F.lit(new).alias("new"))

    stored = salted_join(table, deliveries.where("turn = 1 and known").select(KEY, F.col("source_path").alias("next")), KEY)
    delivered = records.join(deliveries, [KEY, "source_path"])
    values = long(stored, "next", False).union(long(delivered, "next", False)).union(long(delivered.where("known"), "source_path", True))

    def distinct_values(new: bool) -> Column:
        found = F.collect_set(F.when(F.col("new") == new, F.struct("v.value")))
        return F.transform(F.sort_array(found), lambda x: x["value"])

    sets = values.groupBy("source_path", KEY, *numbers, "v.column_name").agg(distinct_values(False).alias("old_values"), distinct_values(True).alias("new_values"))
    person = F.col("PRSN_NBR") if "PRSN_NBR" in numbers else F.lit(None).cast("int").alias("PRSN_NBR")
    changed = sets.where(~F.col("old_values").eqNullSafe(F.col("new_values")))
    return changed.select("source_path", F.lit(name).alias("table_name"), KEY, "UNIT_NBR", person, "column_name", "old_values", "new_values")


def delivery_correction_counts(table: DataFrame, records: DataFrame) -> DataFrame:
    """Per delivered archive: the crashes it delivered, how many of them were
    new (in neither ``table`` nor an earlier delivery) and how many corrected
    a crash already known.  Deliveries are ordered by arrival time, then
    path.  ``records`` are accepted archive records with ``source_path`` and
    ``modificationTime``.

    Each side is first reduced to distinct (crash, delivery) or crash keys,
    so a crash repeated across many rows or deliveries never fans out.
    """
    delivered = records.select(KEY, "source_path", "modificationTime").distinct()
    first = delivered.groupBy(KEY).agg(F.min(F.struct("modificationTime", "source_path")).alias("_first"))
    known = table.select(KEY).distinct().withColumn("_known", F.lit(True))
    flagged = (
        delivered.join(first, KEY, "inner")
        .join(known, KEY, "left")
        .withColumn(
            "_new",
            F.col("_known").isNull()
            & (F.col("_first.source_path") == F.col("source_path"))
            & (F.col("_first.modificationTime") == F.col("modificationTime")),
        )
    )
    return flagged.groupBy(F.col("source_path").alias("path"), "modificationTime").agg(
        F.count(F.lit(1)).alias("crashes"),
        F.count(F.when(F.col("_new"), 1)).alias("new_crashes"),
        F.count(F.when(~F.col("_new"), 1)).alias("corrected_crashes"),
    )


def utc_date(ts: str) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int"))


def daily_delivery_counts(staged: DataFrame) -> DataFrame:
    """Per UTC arrival date: archives, unreadable archives, accepted unit records.

    Works on staged archive rows, batch or streaming.  Archive rows and unit
    record rows are summed by one grouped aggregation, no join.
    """
    is_archive = F.col("kind") == "archive"
    accepted = accepted_record()
    is_unit_record = (F.col("kind") == "record") & (F.col("member") == ARCHIVE_MEMBERS["units"]) & accepted
    rows = staged.where(is_archive | is_unit_record).select(
        utc_date("modificationTime").alias("delivery_date"),
        F.when(is_archive, 1).otherwise(0).alias("a"),
        F.when(is_archive & ~F.col("readable"), 1).otherwise(0).alias("u"),
        F.when(is_unit_record, 1).otherwise(0).alias("r"),
    )
    return rows.groupBy("delivery_date").agg(
        F.sum("a").cast("bigint").alias("archives"),
        F.sum("u").cast("bigint").alias("unreadable"),
        F.sum("r").cast("bigint").alias("unit_records"),
    )
