"""Vehicles followed over all their crashes by their number (VIN).

A VIN is as someone typed it.  It is compared without outer spaces and with a to z
read as A to Z; what then holds other characters than letters and digits, or has
the wrong length, tells nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.operators.components import connected_components
from crashlens.sources.sinks import write_and_reread

KEY = "CRASH_ID"
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def compared_vin(vin: Column) -> Column:
    return F.translate(F.trim(vin), LOWER, UPPER)


def vehicle_crashes(tables: list[DataFrame], lengths: str) -> DataFrame:
    """Distinct ``VIN, CRASH_ID`` of all tables; ``lengths`` is the pattern's count,
    such as ``17`` or ``16,18``."""
    rows = [t.select(compared_vin(F.col("VIN")).alias("VIN"), KEY) for t in tables]
    found = rows[0]
    for more in rows[1:]:
        found = found.union(more)
    return found.where(F.col("VIN").rlike(rf"\A[A-Z0-9]{{{lengths}}}\z")).distinct()


def one_slip_links(vins: DataFrame) -> DataFrame:
    """Links ``a, b`` that connect the VINs one slip apart: a character replaced, left
    out or added, or two neighbours swapped.  VINs have 16 to 18 characters.

    A slip leaves the last 9 characters as they are, or the first 11, or the first 6
    and the last 4.  So each VIN is sent to three places only, where it meets those
    that agree in such a part, and stays there; one that meets no other is dropped.

    There nothing is compared pair by pair either.  A slip that leaves something out
    or swaps leads to another VIN, which is looked up.  VINs that differ in one
    character are equal with ``*`` in its place, and all are linked to the smallest.
    """
    vin, size, one = F.col("VIN"), F.length("VIN"), F.lit(1)

    def part(number: int, same: Column, first: Column, last: Column) -> Column:
        """The characters that agree, and the places where the slip can be."""
        return F.struct(F.xxhash64(F.lit(number), same).alias("same"), first.alias("first"), last.alias("last"))

    parts = F.array(
        part(0, F.right(vin, F.lit(9)), F.lit(1), size - 9),
        part(1, F.concat(F.left(vin, F.lit(6)), F.right(vin, F.lit(4))), F.lit(7), size - 4),
        part(2, F.left(vin, F.lit(11)), F.lit(12), size),
    )
    sent = vins.select("VIN", F.explode(parts).alias("p")).select("VIN", "p.*")
    met = sent.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("same"))).where("n > 1")

    def slips(i: Column) -> Column:
        before, here, following, rest = F.left(vin, i - 1), F.substr(vin, i, one), F.substr(vin, i + 1, one), F.substr(vin, i + 1)
        swapped = F.when(here < following, F.concat(before, following, here, F.substr(vin, i + 2)))
        return F.array(F.concat(before, F.lit("*"), rest), F.concat(before, rest), swapped)

    forms = F.concat(F.array(vin), F.flatten(F.transform(F.sequence("first", "last"), slips)))
    formed = met.select("same", "VIN", F.explode(forms).alias("form")).where("form is not null")
    alike = Window.partitionBy("same", "form")
    typed = F.max(F.when(vin == F.col("form"), vin)).over(alike)
    other = F.when(F.contains("form", F.lit("*")), F.min(vin).over(alike)).otherwise(typed)
    return formed.select(vin.alias("a"), other.alias("b")).where("a <> b")


def vehicle_histories(tables: list[DataFrame], folder: str) -> DataFrame:
    """``VIN, spellings, crashes`` of each vehicle: its spellings in order, named by
    the first, and in how many crashes it was.

    VINs of 16 to 18 characters that a chain of single slips connects are one
    vehicle.  The number printed on blank forms is a vehicle like any other.  Steps
    are written below ``folder``.
    """
    crashes = write_and_reread(vehicle_crashes(tables, "16,18"), f"{folder}/crashes")
    links = one_slip_links(crashes.select("VIN").distinct())
    named = connected_components(links, f"{folder}/links").toDF("VIN", "first")
    # Only vehicles with several spellings can have the same crash twice.
    once = crashes.join(named, "VIN", "left_anti").groupBy("VIN").agg(F.count(F.lit(1)).alias("crashes"))
    rows = crashes.join(named, "VIN")
    spellings = named.groupBy("first").agg(F.sort_array(F.collect_list("VIN")).alias("spellings"))
    counts = rows.select("first", KEY).distinct().groupBy("first").agg(F.count(F.lit(1)).alias("crashes"))
    several = spellings.join(counts, "first").select(F.col("first").alias("VIN"), "spellings", "crashes")
    return once.select("VIN", F.array("VIN").alias("spellings"), "crashes").union(several)


def linked_crashes(tables: list[DataFrame], folder: str) -> DataFrame:
    """``CRASH_ID, group_id, crashes``: crashes connected through vehicles that were
    in several of them, named by the smallest, and how many the group has.

    Only VINs of 17 characters link crashes.  Each crash is linked to the first one
    of its vehicle, so a vehicle with very many crashes makes no more links than
    crashes.  Steps are written below ``folder``.
    """
    seen = vehicle_crashes(tables, "17")
    first = seen.groupBy("VIN").agg(F.min(KEY).alias("b"))
    links = seen.join(first, "VIN").select(F.col(KEY).alias("a"), "b").where("a <> b")
    every = tables[0].select(KEY)
    for more in tables[1:]:
        every = every.union(more.select(KEY))
    groups = connected_components(links, folder).toDF(KEY, "group_id")
    rows = every.distinct().join(groups, KEY, "left").withColumn("group_id", F.coalesce("group_id", KEY))
    sizes = rows.groupBy("group_id").agg(F.count(F.lit(1)).alias("crashes"))
    return rows.join(sizes, "group_id").select(KEY, "group_id", "crashes")
