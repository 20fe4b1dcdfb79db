"""The ten analysis answers after every delivery.

What a crash adds to each answer follows from its own rows alone: all joins
match on the crash.  So every version of a crash, as given or as an archive
delivered it, is counted once, into *shares*.  Later deliveries only add shares.
The answers at any moment are sums over the versions that stood then: a version
adds its shares when it is delivered and takes them back when the next one is.
Running sums over these changes give each total, and the crash tables are never
built or read again for a moment in between.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.predicates import is_integer_text, known_value, licence_type_in
from crashlens.operators.joins import joined_counts_per_key
from crashlens.plans import analyses as A
from crashlens.schema import IGNORE_CODES

KEY = "CRASH_ID"
# A crash as one archive delivered it; the archive of given rows is "".
VERSION = (KEY, "source_path")
GIVEN = ""

# Measures are numbered as the analyses that they answer.  Two more are the lists
# of colours and plate states by which analysis 10 selects vehicles.
CASUALTIES, TOP_ETHNICITY, SPEEDING, COLOURS, PLATE_STATES = 6, 7, 10, 11, 12
ROW_COUNTS = (1, 2, 4, 9)
# First and last rank that each ranked measure reports.
RANKS = {3: (1, 5), 5: (1, 1), CASUALTIES: (3, 5), 8: (1, 5), COLOURS: (1, 10), PLATE_STATES: (1, 25)}
SPEEDING_RANKS = 5

LABELS = ("label", "detail", "place")
SHARES_SCHEMA = "CRASH_ID bigint, source_path string, measure int, label string, detail string, place string, rows bigint, known bigint, value bigint"
ARCHIVES_SCHEMA = "source_path string, modificationTime timestamp"


def _share(measure: int, counts: DataFrame, labels: Sequence[str], rows: Column, known: Column, value: Column) -> DataFrame:
    named = [F.col(c) for c in labels] + [F.lit(None).cast("string")] * (len(LABELS) - len(labels))
    numbers = (x.cast("bigint").alias(n) for x, n in ((rows, "rows"), (known, "known"), (value, "value")))
    return counts.select(*VERSION, F.lit(measure).alias("measure"), *(c.alias(n) for c, n in zip(named, LABELS)), *numbers)


def casualty_shares(units: DataFrame) -> DataFrame:
    """Injuries plus deaths per make of each version.  Every version with vehicles
    has such a share; ``known`` counts the rows that have a value."""
    value = F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")
    sums = units.groupBy(*VERSION, "VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("n"), F.count(value).alias("known"), F.sum(value).alias("sum"))
    return _share(CASUALTIES, sums, ["VEH_MAKE_ID"], F.col("n"), F.col("known"), F.coalesce("sum", F.lit(0)))


def answer_shares(tables: Mapping[str, DataFrame], codes: Sequence[str] = IGNORE_CODES) -> DataFrame:
    """What each version of a crash adds to the ten answers.

    ``tables`` are units, persons, charges and damages with ``source_path``.  All
    sides are counted per version before they meet, so a crash with very many rows
    is one row per label.
    """
    units, persons, charges, damages = (tables[t] for t in ("units", "persons", "charges", "damages"))

    def joined(measure: int, *sides: tuple[DataFrame, list[str]]) -> DataFrame:
        n = F.col("count")
        return _share(measure, joined_counts_per_key(sides, VERSION), [c for _, by in sides for c in by], n, n, n)

    def known(column: str) -> DataFrame:
        return units.where(known_value(column, codes))

    killed = A.killed_males(persons).groupBy(*VERSION).count().where("count > 2")
    one = F.lit(1)
    parts = [
        _share(1, killed, [], one, one, one),
        joined(2, (A.two_wheelers(units), [])),
        joined(3, (A.fatal_drivers(persons), []), (known("VEH_MAKE_ID"), ["VEH_MAKE_ID"])),
        joined(4, (A.hit_and_run_charges(charges), []), (A.licensed_drivers(persons), []), (units, [])),
        joined(5, (persons.where(F.col("PRSN_GNDR_ID") != A.FEMALE), ["DRVR_LIC_STATE_ID"])),
        casualty_shares(units),
        joined(TOP_ETHNICITY, (known("VEH_BODY_STYL_ID"), ["VEH_BODY_STYL_ID"]), (persons, ["PRSN_ETHNICITY_ID"])),
        joined(8, (persons.where((F.col("PRSN_ALC_RSLT_ID") == A.ALCOHOL_POSITIVE) & known_value("DRVR_ZIP", codes)), ["DRVR_ZIP"])),
        joined(9, (A.no_property_damage(damages), []), (A.insured_severe_units(units, (*codes, "NO DAMAGE")), [])),
        joined(
            SPEEDING,
            (charges.where(F.col("CHARGE").contains(A.SPEED)), []),
            (persons.where(licence_type_in()), []),
            (known("VEH_COLOR_ID").where(~is_integer_text("VEH_LIC_STATE_ID")), ["VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_LIC_STATE_ID"]),
        ),
        joined(COLOURS, (known("VEH_COLOR_ID"), ["VEH_COLOR_ID"])),
        joined(PLATE_STATES, (units.where(~is_integer_text("VEH_LIC_STATE_ID")), ["VEH_LIC_STATE_ID"])),
    ]
    shares = parts[0]
    for part in parts[1:]:
        shares = shares.union(part)
    return shares


def delivered_shares(shares: DataFrame, units: DataFrame) -> DataFrame:
    """The shares of crashes that their archive delivers, which are those that its
    vehicle records name."""
    return shares.join(units.select(*VERSION).distinct(), list(VERSION), "left_semi").select(*shares.columns)


def delivery_states(shares: DataFrame, archives: DataFrame) -> DataFrame:
    """The archives that deliver any crash, numbered from 1 in order of arrival
    (ties by path); state 0 is that of the given rows.  One row per archive."""
    delivering = shares.where(F.col("measure") == CASUALTIES).select("source_path").distinct()
    given = archives.where(F.col("source_path") == GIVEN)
    later = archives.where(F.col("source_path") != GIVEN).join(delivering, "source_path", "left_semi")
    in_order = Window.orderBy(F.col("modificationTime").asc_nulls_first(), "source_path")
    return given.union(later.select(*given.columns)).withColumn("state", F.row_number().over(in_order) - 1)


def total_periods(shares: DataFrame, states: DataFrame) -> DataFrame:
    """Each total with the states ``state`` to ``until`` (not included; NULL: still
    so) in which it stood."""
    new = shares.where(F.col("source_path") != GIVEN)
    delivered = new.where(F.col("measure") == CASUALTIES).select(*VERSION).distinct().join(states.select("source_path", "state"), "source_path")
    following = F.lead("state").over(Window.partitionBy(KEY).orderBy("state"))
    versions = delivered.select(*VERSION, "state", following.alias("until"))
    first = delivered.groupBy(KEY).agg(F.min("state").alias("until"))
    given = shares.where(F.col("source_path") == GIVEN).withColumn("state", F.lit(0)).join(first, KEY, "left")
    spans = given.unionByName(new.join(versions, list(VERSION)))

    change = F.explode(F.array(F.struct(F.col("state"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("state"), F.lit(-1).alias("sign"))))
    numbers = ("rows", "known", "value")
    changes = spans.select("measure", *LABELS, *numbers, change.alias("c")).where("c.state is not null")
    changes = changes.select("measure", *LABELS, "c.state", *((F.col(n) * F.col("c.sign")).alias(n) for n in numbers))
    # Row counts are answers also where there is nothing to count.
    none = states.where("state = 0").select(
        F.explode(F.array(*map(F.lit, ROW_COUNTS))).alias("measure"), *(F.lit(None).cast("string").alias(c) for c in LABELS), "state",
        *(F.lit(0).cast("bigint").alias(n) for n in numbers),
    )
    steps = changes.union(none).groupBy("measure", *LABELS, "state").agg(*(F.sum(n).alias(n) for n in numbers))
    in_order = Window.partitionBy("measure", *LABELS).orderBy("state")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = steps.select("measure", *LABELS, "state", F.lead("state").over(in_order).alias("until"), *(F.sum(n).over(so_far).alias(n) for n in numbers))
    counted = F.col("measure").isin(*ROW_COUNTS)
    value = F.when(counted | (F.col("known") > 0), F.col("value"))
    return totals.where(counted | (F.col("rows") > 0)).select("measure", *LABELS, "state", "until", value.alias("value"))


def answers_over_time(periods: DataFrame, states: DataFrame, n_states: int) -> DataFrame:
    """The report rows of every state, with the archive that brought it about.

    Ties are broken as in the analyses.  Totals are laid out per state here: makes,
    colours, plate states and ZIP codes times the archives, whatever the number of
    crashes.
    """
    each = F.explode(F.sequence(F.col("state"), F.coalesce("until", F.lit(n_states)) - 1))
    totals = periods.withColumn("state", each).drop("until")

    def ranked(rows: DataFrame, *group: str) -> DataFrame:
        order = Window.partitionBy("state", *group).orderBy(F.col("value").desc_nulls_last(), F.col("label").asc_nulls_last())
        return rows.withColumn("rank", F.row_number().over(order))

    within = [(F.col("measure") == m) & F.col("rank").between(*ranks) for m, ranks in RANKS.items()]
    chosen = within[0]
    for condition in within[1:]:
        chosen = chosen | condition
    most = max(last for _, last in RANKS.values())
    top = ranked(totals.where(F.col("measure").isin(*RANKS)), "measure").where(F.col("rank") <= most).where(chosen)

    by_style = Window.partitionBy("state", "label").orderBy(F.col("value").desc())
    ethnicities = totals.where(F.col("measure") == TOP_ETHNICITY).withColumn("rank", F.rank().over(by_style)).where("rank = 1")

    colours = top.where(F.col("measure") == COLOURS).select("state", F.col("label").alias("detail"))
    plates = top.where(F.col("measure") == PLATE_STATES).select("state", F.col("label").alias("place"))
    speeding = totals.where(F.col("measure") == SPEEDING).join(colours, ["state", "detail"], "left_semi").join(plates, ["state", "place"], "left_semi")
    makes = speeding.groupBy("state", "measure", "label").agg(F.sum("value").alias("value")).withColumn("detail", F.lit(None).cast("string"))
    makes = ranked(makes).where(F.col("rank") <= SPEEDING_RANKS)

    columns = ("state", "measure", "label", "detail", "value")
    answers = totals.where(F.col("measure").isin(*ROW_COUNTS)).select(*columns)
    for part in (top.where(F.col("measure") < COLOURS), ethnicities, makes):
        answers = answers.union(part.select(*columns))
    archive = F.when(F.col("source_path") != GIVEN, F.col("source_path")).alias("source_path")
    return answers.join(states, "state").select(archive, F.col("modificationTime").alias("valid_from"), F.col("measure").alias("analysis"), "label", "detail", "value")


def latest_casualties(shares: DataFrame, archives: DataFrame) -> DataFrame:
    """Injuries plus deaths per make, each crash as its latest delivery has it.

    An earlier version's share no longer counts, in whatever order the archives
    came; a make without any known value has NULL.
    """
    versions = shares.select(*VERSION).distinct().join(archives, "source_path")
    # The given rows have no time, which sorts before every other.
    latest = versions.groupBy(KEY).agg(F.max(F.struct("modificationTime", "source_path")).alias("latest")).select(KEY, "latest.source_path")
    standing = shares.join(latest, list(VERSION), "left_semi")
    total = F.when(F.sum("known") > 0, F.sum("value")).alias(A.CASUALTY_TOTAL)
    return standing.groupBy(F.col("label").alias("VEH_MAKE_ID")).agg(total)
