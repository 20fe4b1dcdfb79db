"""Runnable crash jobs.

Every function here takes a Spark session and the folder holding the crash
tables (``<folder>/<table>.parquet``, archives in ``archives.parquet``) and
returns a DataFrame.  Analyses whose result is a table of record write it to
their result folder (``storage.result_path``), replacing any earlier output.
Row-level results are returned as their plan over the source tables or
over archive records staged in a folder of the run (top-k ties are broken by
key, so the returned rows are the written rows); small results such as
rankings and reports are returned as a read of a copy kept in the run's own
folder, and their staging folder is dropped.  A returned DataFrame never
reads files that a later run of the same job replaces.  Summaries that are
not tables of record return a lazy DataFrame without writing.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans import analyses as A
from crashlens.plans import approx as X
from crashlens.plans import blocks as B
from crashlens.plans import circumstances as CI
from crashlens.plans import crashes as C
from crashlens.plans import delivery as D
from crashlens.plans import history as H
from crashlens.plans import profiles as P
from crashlens.plans import quality as Q
from crashlens.plans import report as R
from crashlens.plans import variants as V
from crashlens.plans import vehicles as VH
from crashlens.schema import ARCHIVE_MEMBERS, EARLIER_UNITS, IGNORE_CODES, column_names
from crashlens.sources import archives as AR
from crashlens.sources.sinks import OUTPUT_FORMATS, read_result, write_and_reread, write_result
from crashlens.sources.tables import TABLE_NAMES, CrashTables, load_tables, read_table
from crashlens.storage import output_root, remove_run_folder, result_path, run_scratch
from crashlens.streaming import aggregates as S
from crashlens.streaming import ingest as I
from crashlens.streaming import shares as SH
from crashlens.streaming.sources import archive_stream, table_stream

log = logging.getLogger("crashlens")


def _tables(spark: SparkSession, data_dir: str) -> CrashTables:
    return load_tables(spark, data_dir)


def _archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return AR.read_archives(spark, f"{data_dir.rstrip('/')}/archives.parquet")


def _written(spark: SparkSession, name: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` as the result ``name`` (replacing the old one); return ``df``.

    For row-level results: reading them again costs what computing them
    costs, and no second copy of a large table is kept.
    """
    write_result(df, result_path(spark, name), fmt)
    return df


def _written_once(spark: SparkSession, name: str, df: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Write a result once into this run's folder, copy it to the result
    ``name``, and return the run's copy.

    For results that cost more to compute than to copy: rankings, reports, joins
    and merges.  What is returned stays valid when a later run replaces the
    result folder.
    """
    kept = _kept(spark, name, df)
    write_result(kept, result_path(spark, name), fmt)
    return kept


def _kept(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """``df`` written once into a folder of this run and read back."""
    return write_and_reread(df, f"{run_scratch(spark, name)}/result")


# ------------------------------------------------------------ the analyses


def male_fatality_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes with more than two male person rows killed; written."""
    return _written(spark, "male_fatality_crashes", A.male_fatality_crashes(_tables(spark, data_dir).persons))


def two_wheelers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows with a motorcycle body style; written."""
    return _written(spark, "two_wheelers", A.two_wheelers(_tables(spark, data_dir).units))


def top_makes_fatal_no_airbag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five makes in crashes where a driver died, airbag not deployed; written."""
    t = _tables(spark, data_dir)
    return _written_once(spark, "top_makes_fatal_no_airbag", A.top_makes_fatal_no_airbag(t.persons, t.units))


def licensed_hit_and_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle x hit-and-run charge x licensed driver combinations; written."""
    t = _tables(spark, data_dir)
    return _written_once(spark, "licensed_hit_and_run", A.licensed_hit_and_run(t.units, t.charges, t.persons))


def top_state_non_female(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence state with most non-female person rows; written."""
    return _written_once(spark, "top_state_non_female", A.top_state_non_female(_tables(spark, data_dir).persons))


def makes_casualties_3rd_to_5th(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes ranked third to fifth by injuries plus deaths; written."""
    return _written_once(spark, "makes_casualties_3rd_to_5th", A.makes_casualties_3rd_to_5th(_tables(spark, data_dir).units))


def top_ethnicity_per_body_style(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent ethnicity per known body style, ties kept; written."""
    t = _tables(spark, data_dir)
    return _written_once(spark, "top_ethnicity_per_body_style", A.top_ethnicity_per_body_style(t.units, t.persons))


def top_alcohol_zips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five known ZIPs by alcohol-positive person rows; written."""
    return _written_once(spark, "top_alcohol_zips", A.top_alcohol_zips(_tables(spark, data_dir).persons))


def insured_severe_no_property_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """NONE-damage entry x insured severely damaged unit pairs; written."""
    t = _tables(spark, data_dir)
    return _written_once(spark, "insured_severe_no_property_damage", A.insured_severe_no_property_damage(t.damages, t.units))


def top_speeding_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five makes in speeding cases within top colours and states; written."""
    t = _tables(spark, data_dir)
    return _written_once(spark, "top_speeding_makes", A.top_speeding_makes(t.charges, t.persons, t.units))


def analysis_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ten answers in one table; written."""
    return _written_once(spark, "analysis_report", R.analysis_report(_tables(spark, data_dir)))


# ---------------------------------------------------- building blocks, variants


def licence_class_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct licence class values, exact text, NULL one of them."""
    return V.licence_class_values(_tables(spark, data_dir).persons)


def top_plate_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k commonest plate states that are not integers (NULL is a state)."""
    return A.top_plate_states(_tables(spark, data_dir).units)


def top_vehicle_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k commonest colours, NULL and placeholders excluded."""
    return A.top_vehicle_colours(_tables(spark, data_dir).units)


def make_casualty_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injuries plus deaths per make; NULL and placeholder makes are makes."""
    return A.make_casualty_totals(_tables(spark, data_dir).units)


def fatal_no_airbag_make_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full per-make count behind ``top_makes_fatal_no_airbag``."""
    t = _tables(spark, data_dir)
    return V.fatal_no_airbag_make_counts(t.persons, t.units)


def two_wheeler_crash_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct crashes with at least one motorcycle unit (0 if none)."""
    return V.two_wheeler_crash_count(_tables(spark, data_dir).units)


def insured_severe_crash_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct crashes with a ``NONE`` property entry and an insured unit damaged above level 4 (0 if
    none)."""
    t = _tables(spark, data_dir)
    return V.insured_severe_crash_count(t.damages, t.units)


def hit_and_run_licensed_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles (CRASH_ID, UNIT_NBR) whose own licensed driver was charged with hit and run, matched on
    crash and unit; each vehicle once."""
    t = _tables(spark, data_dir)
    return V.hit_and_run_licensed_units(t.units, t.charges, t.persons)


def top_makes_fatal_no_airbag_own_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top makes of the drivers' own vehicles (same crash and unit) where the driver died without the
    airbag deploying."""
    t = _tables(spark, data_dir)
    return V.top_makes_fatal_no_airbag_own_vehicle(t.persons, t.units)


def top_makes_fatal_other_airbag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top makes in crashes where a driver died and the airbag state was present
    and anything but ``NOT DEPLOYED``; no make is excluded."""
    t = _tables(spark, data_dir)
    return V.top_makes_fatal_other_airbag(t.persons, t.units)


def hit_and_run_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Charge rows whose text contains ``HIT AND RUN`` (case-sensitive)."""
    return A.hit_and_run_charges(_tables(spark, data_dir).charges)


def strictly_licensed_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver rows whose licence class is a real class: present and not ``NA``, ``UNKNOWN`` or
    ``UNLICENSED``."""
    return V.strictly_licensed_drivers(_tables(spark, data_dir).persons)


def occupational_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows of any type holding an ``OCCUPATIONAL`` licence."""
    return V.occupational_licences(_tables(spark, data_dir).persons)


def strict_hit_and_run_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of (hit-and-run charge, strictly licensed driver, vehicle) combinations sharing a crash,
    counted per crash and summed."""
    t = _tables(spark, data_dir)
    return V.strict_hit_and_run_count(t.charges, t.persons, t.units)


def hit_and_run_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licensed hit-and-run combinations with every column of all three tables; names found in more
    than one table get the table name as prefix (``units_UNIT_NBR``, ``charges_PRSN_NBR``, ...)."""
    t = _tables(spark, data_dir)
    return V.hit_and_run_detail(t.units, t.charges, t.persons)


def fatal_unknown_make_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Killed drivers whose airbag state is present and not ``NOT DEPLOYED``, paired with each vehicle
    of make ``NA`` in their crash.  ``UNIT_NBR`` of both sides is kept, as ``persons_UNIT_NBR`` and
    ``units_UNIT_NBR``."""
    t = _tables(spark, data_dir)
    return V.fatal_unknown_make_rows(t.persons, t.units)


def top_makes_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five makes by injuries plus deaths, placeholders and NULL included."""
    return V.top_makes_casualties(_tables(spark, data_dir).units)


def top_ethnicity_all_body_styles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ethnicity per body style with NULL and placeholder styles kept."""
    t = _tables(spark, data_dir)
    return V.top_ethnicity_all_body_styles(t.units, t.persons)


def top_alcohol_zips_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top alcohol-positive ZIP values with no ZIP excluded, NULL included."""
    return V.top_alcohol_zips_raw(_tables(spark, data_dir).persons)


def insured_severe_valid_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """``insured_severe_no_property_damage`` excluding only ``NA``, ``NO DAMAGE`` and ``INVALID VALUE``
    scales, so ``UNKNOWN`` can qualify."""
    t = _tables(spark, data_dir)
    return V.insured_severe_valid_scale(t.damages, t.units)


def top_alcohol_zips_present(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top alcohol-positive ZIPs, excluding only NULL and the text ``NULL``."""
    return V.top_alcohol_zips_present(_tables(spark, data_dir).persons)


# -------------------------------------------------- single-operator queries


def unit_crash_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crash number of every unit row (a one-column projection)."""
    return B.unit_crash_ids(_tables(spark, data_dir).units)


def persons_without_unit_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows without their unit and person numbers, as joined in the hit-and-run analysis."""
    return B.persons_without_unit_numbers(_tables(spark, data_dir).persons)


def units_with_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows with injuries plus deaths added (NULL if either is NULL)."""
    return B.units_with_casualties(_tables(spark, data_dir).units)


def alcohol_positive_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows whose alcohol result is exactly ``Positive``."""
    return B.alcohol_positive_persons(_tables(spark, data_dir).persons)


def non_female_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows whose gender is present and not ``FEMALE``."""
    return B.non_female_persons(_tables(spark, data_dir).persons)


def insured_severe_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insured units with either damage scale above level 4 (text order)."""
    return B.insured_severe_units(_tables(spark, data_dir).units)


def licensed_type_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows with a driver or commercial driver licence type."""
    return B.licensed_type_persons(_tables(spark, data_dir).persons)


def units_with_known_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows whose make is neither NULL nor a placeholder code."""
    return B.units_with_known_make(_tables(spark, data_dir).units)


def units_damaged_above_level_4(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows whose first damage scale sorts after ``DAMAGED 4`` as text."""
    return B.units_damaged_above_level_4(_tables(spark, data_dir).units)


def units_with_non_numeric_plate_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows whose plate state is not integer text (NULL included)."""
    return B.units_with_non_numeric_plate_state(_tables(spark, data_dir).units)


def body_style_ethnicity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (unit, person) pair of a crash with the unit's body style and the person's ethnicity; hot
    crashes are salted across tasks."""
    t = _tables(spark, data_dir)
    return B.body_style_ethnicity_pairs(t.units, t.persons)


def units_in_top_colours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit rows whose colour is among the k commonest known colours, by a semi join against the
    broadcast top-k list."""
    return B.units_in_top_colours(_tables(spark, data_dir).units)


def person_rows_per_zip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Person rows per driver ZIP, NULL one group."""
    return B.person_rows_per_zip(_tables(spark, data_dir).persons)


def body_style_ethnicity_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(unit, person) pairs of a crash per (body style, ethnicity), counted per crash and multiplied,
    without building the pairs."""
    t = _tables(spark, data_dir)
    return B.body_style_ethnicity_counts(t.units, t.persons)


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and columns of each loaded crash table."""
    return B.table_row_counts(_tables(spark, data_dir))


def unit_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of unit rows, as a one-row table."""
    return B.unit_row_count(_tables(spark, data_dir).units)


def makes_by_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every make with its casualty total, highest first, NULL totals last."""
    return B.makes_by_casualties(_tables(spark, data_dir).units)


def makes_3rd_to_5th_by_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualty positions 3 to 5 as the distinct difference of the top five and the top two (NULL equal
    to NULL)."""
    return B.makes_3rd_to_5th_by_difference(_tables(spark, data_dir).units)


# -------------------------------------------------------------- profiles


def licence_detail_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers, endorsements and restrictions per driver licence class."""
    t = _tables(spark, data_dir)
    return P.licence_detail_by_class(t.persons, t.endorsements, t.restrictions)


def crash_severity_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persons and killed persons per make of the vehicle they were in."""
    t = _tables(spark, data_dir)
    return P.crash_severity_by_make(t.persons, t.units)


# ------------------------------------------------------------ data quality


def code_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table, text column and distinct value: how many rows hold it."""
    return Q.code_value_counts(_tables(spark, data_dir))


def repeated_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: rows, and distinct whole rows (NULL equal to NULL)."""
    return Q.repeated_row_counts(_tables(spark, data_dir))


def orphan_child_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dependent table: its rows, and how many have no matching unit (same crash and unit number;
    NULL unit numbers never match) or, for damages, no unit row of the same crash."""
    return Q.orphan_child_rows(_tables(spark, data_dir))


def conflicting_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle and person records repeated with different content."""
    t = _tables(spark, data_dir)
    return Q.conflicting_records(t.units, t.persons)


def approx_distinct_crashes_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct crashes per make (HyperLogLog++, within 5%)."""
    return X.approx_distinct_crashes_by_make(_tables(spark, data_dir).units)


def approx_top_makes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k commonest makes by unit rows with their counts."""
    return X.approx_top_makes(_tables(spark, data_dir).units)


def approx_crashes_by_licence_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct crashes per driver licence state (within 5%)."""
    return X.approx_crashes_by_licence_state(_tables(spark, data_dir).persons)


# --------------------------------------------------------- archive loading


def _load_from_archives(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Unpack one table's member of every archive, once, into a staging
    folder of this run; write the typed table, its rejected records and the
    unreadable archives; return the typed table.

    The returned table is the run's own typed copy, which a later run never
    replaces; the staging folder is dropped.
    """
    name = f"archive_{table}_load"
    run = run_scratch(spark, name)
    staged = AR.stage_archives(_archives(spark, data_dir), run, [table])
    typed = _kept(spark, name, AR.typed_table(staged, table))
    outputs = [
        (AR.rejected_records(staged, [table]), f"{name}/rejected"),
        (AR.unreadable_archives(staged), f"{name}/unreadable"),
        (typed, f"{name}/table"),
    ]
    with ThreadPoolExecutor(max_workers=PARALLEL_JOBS) as pool:
        list(pool.map(lambda o: write_result(o[0], result_path(spark, o[1])), outputs))
    remove_run_folder(spark, run)
    return typed


def archive_units_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The units member of every readable archive as a typed units table."""
    return _load_from_archives(spark, data_dir, "units")


def archive_persons_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The persons member of every readable archive as a typed persons table."""
    return _load_from_archives(spark, data_dir, "persons")


def archive_charges_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The charges member of every readable archive as a typed charges table."""
    return _load_from_archives(spark, data_dir, "charges")


def archive_damages_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The damages member of every readable archive as a typed damages table."""
    return _load_from_archives(spark, data_dir, "damages")


def archive_endorsements_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The endorsements member of every readable archive as a typed endorsements table."""
    return _load_from_archives(spark, data_dir, "endorsements")


def archive_restrictions_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The restrictions member of every readable archive as a typed restrictions table."""
    return _load_from_archives(spark, data_dir, "restrictions")


def _from_staged(spark: SparkSession, data_dir: str, name: str, derive, tables=None) -> DataFrame:
    """A small result derived from archives staged for this run only: kept
    as its own copy, after which the staging folder is dropped."""
    run = run_scratch(spark, name)
    staged = AR.stage_archives(_archives(spark, data_dir), run, *([tables] if tables else []))
    kept = _kept(spark, name, derive(staged))
    remove_run_folder(spark, run)
    return kept


def archive_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted and rejected records per archive and expected member."""
    return _from_staged(spark, data_dir, "archive_load_report", AR.load_report)


def archive_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rejected record of the expected members, with where it came from."""
    return _from_staged(spark, data_dir, "archive_rejected_records", AR.rejected_records)


# ------------------------------------------------------------- batch run

# Independent Spark jobs a batch run submits at the same time.
PARALLEL_JOBS = 4

ANALYSES: dict[int, Callable[[CrashTables, Sequence[str]], DataFrame]] = {
    1: lambda t, c: A.male_fatality_crashes(t.persons),
    2: lambda t, c: A.two_wheelers(t.units),
    3: lambda t, c: A.top_makes_fatal_no_airbag(t.persons, t.units, c),
    4: lambda t, c: A.licensed_hit_and_run(t.units, t.charges, t.persons),
    5: lambda t, c: A.top_state_non_female(t.persons),
    6: lambda t, c: A.makes_casualties_3rd_to_5th(t.units),
    7: lambda t, c: A.top_ethnicity_per_body_style(t.units, t.persons, c),
    8: lambda t, c: A.top_alcohol_zips(t.persons, c),
    9: lambda t, c: A.insured_severe_no_property_damage(
        t.damages, t.units, (*c, "NO DAMAGE")
    ),
    10: lambda t, c: A.top_speeding_makes(t.charges, t.persons, t.units, c),
}


def run_analyses(
    spark: SparkSession,
    tables: CrashTables,
    out: str,
    codes: Sequence[str] = IGNORE_CODES,
    fmt: str = "parquet",
    run_dir: str | None = None,
) -> DataFrame:
    """Write the ten analysis results under ``out`` and the combined report;
    return the report.

    A failing analysis is logged and left out of the report; the others still
    run.  The report is built from the written results, so it shows exactly
    the rows each analysis wrote, and no analysis runs twice.  The returned
    report is a copy kept in ``run_dir`` (a fresh folder of this run by
    default), which a later run does not replace.
    """

    def run_one(number: int) -> DataFrame | None:
        try:
            result = ANALYSES[number](tables, codes)
            write_result(result, f"{out}/analysis{number}", fmt)
            return read_result(spark, f"{out}/analysis{number}", result.schema, fmt)
        except Exception:
            log.exception("analysis %d failed", number)
            return None

    # The analyses are independent Spark jobs; submitting a few at once lets
    # the scheduler overlap their stages instead of idling between them.
    with ThreadPoolExecutor(max_workers=PARALLEL_JOBS) as pool:
        done = dict(zip(ANALYSES, pool.map(run_one, ANALYSES)))
    written = {n: df for n, df in done.items() if df is not None}
    if not written:
        raise RuntimeError("every analysis failed; see the log")
    run_dir = run_dir or run_scratch(spark, "analysis-run")
    report = write_and_reread(R.report_from_results(written), f"{run_dir}/report")
    write_result(report, f"{out}/report", fmt)
    return report


def crash_analysis_run(
    spark: SparkSession,
    data_dir: str,
    codes: Sequence[str] = IGNORE_CODES,
    fmt: str = "parquet",
) -> DataFrame:
    """The whole batch over ``archives.parquet`` in the folder; see ``run_archives``."""
    return run_archives(spark, _archives(spark, data_dir), codes, fmt)


def run_archives(spark: SparkSession, archives: DataFrame, codes: Sequence[str] = IGNORE_CODES, fmt: str = "parquet") -> DataFrame:
    """Unpack delivered archives into the six crash tables (written as Parquet
    with their declared types under the job's result folder), set rejected
    records and what could not be read aside there, run the ten analyses, write
    each result and the combined report, return the report.  The staging folder
    of the unpacked records is dropped at the end.
    """
    out = result_path(spark, "crash_analysis_run")
    run = run_scratch(spark, "crash_analysis_run")
    staged = AR.stage_archives(archives, run)
    write_result(AR.rejected_records(staged), f"{out}/rejected")
    write_result(AR.unreadable_archives(staged), f"{out}/unreadable")
    tables = load_staged_tables(staged, f"{out}/tables")
    report = run_analyses(spark, tables, out, codes, fmt)
    remove_run_folder(spark, run)
    return report


def csv_tables_analysis_run(
    spark: SparkSession,
    folder: str,
    paths: Mapping[str, str] = ARCHIVE_MEMBERS,
    codes: Sequence[str] = IGNORE_CODES,
    fmt: str = "parquet",
    multiline: bool = True,
) -> DataFrame:
    """The ten analyses and their report over extracted CSV tables.

    ``paths`` says where in ``folder`` each table lies, as a file or a folder of
    part files.  Columns that are not declared are carried into the whole-row
    results.  The text is parsed once, into Parquet files of this run.  A table
    that cannot be read is logged, and only the analyses that need it fail.
    """
    name = "csv_tables_analysis_run"
    run = run_scratch(spark, name)
    given = CrashTables(spark, {t: f"{folder.rstrip('/')}/{path}" for t, path in paths.items()}, "csv", multiline=multiline, keep_others=True)

    def convert(table: str) -> bool:
        try:
            write_result(given.table(table), f"{run}/{table}")
            return True
        except Exception:
            log.exception("table %s cannot be read", table)
            return False

    with ThreadPoolExecutor(max_workers=PARALLEL_JOBS) as pool:
        converted = {t: f"{run}/{t}" for t, done in zip(paths, pool.map(convert, paths)) if done}
    report = run_analyses(spark, CrashTables(spark, converted, keep_others=True), result_path(spark, name), codes, fmt)
    remove_run_folder(spark, run)
    return report


def corrected_analysis_run(spark: SparkSession, data_dir: str, codes: Sequence[str] = IGNORE_CODES, fmt: str = "parquet") -> DataFrame:
    """Apply delivered archives to all six crash tables, then run the ten analyses.

    Whichever archive delivers a crash's vehicles last replaces its rows in every
    table.  The updated tables, rejected records, unreadable archives, results and
    report are written under the job's result folder; the report is returned.
    """
    out = result_path(spark, "corrected_analysis_run")
    run, kept = (run_scratch(spark, "corrected_analysis_run") for _ in range(2))
    staged = AR.stage_archives(_archives(spark, data_dir), run)
    write_result(AR.rejected_records(staged), f"{out}/rejected")
    write_result(AR.unreadable_archives(staged), f"{out}/unreadable")
    latest = write_and_reread(D.latest_delivery(AR.typed_table(staged, "units", with_time=True)), kept)
    tables = _tables(spark, data_dir)

    def update(t: str) -> DataFrame:
        merged = D.merge_deliveries(tables.table(t), AR.typed_table(staged, t), column_names(t), latest)
        return write_and_reread(merged, f"{out}/tables/{t}")

    with ThreadPoolExecutor(max_workers=PARALLEL_JOBS) as pool:
        updated = dict(zip(TABLE_NAMES, pool.map(update, TABLE_NAMES)))
    report = run_analyses(spark, CrashTables.from_frames(spark, updated), out, codes, fmt)
    for folder in (run, kept):
        remove_run_folder(spark, folder)
    return report


def load_staged_tables(staged: DataFrame, folder: str) -> CrashTables:
    """Write the six typed tables of staged archive records under ``folder``
    (a few at once) and return them read back, lineage cut."""
    spark = staged.sparkSession

    def write(t: str) -> DataFrame:
        return write_and_reread(AR.typed_table(staged, t, with_source=False), f"{folder}/{t}")

    with ThreadPoolExecutor(max_workers=PARALLEL_JOBS) as pool:
        frames = dict(zip(TABLE_NAMES, pool.map(write, TABLE_NAMES)))
    return CrashTables.from_frames(spark, frames)


# ------------------------------------------------------- deliveries, I/O


def crash_delivery_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units with each delivered crash replaced by its latest delivery; the
    merged table is written as the new units table of the result folder."""
    return merge_deliveries(spark, _tables(spark, data_dir).units, _archives(spark, data_dir))


def merge_deliveries(spark: SparkSession, units: DataFrame, archives: DataFrame) -> DataFrame:
    """Apply the corrections in ``archives`` to ``units``, which may be what an
    earlier merge returned.  The merge runs once, into a folder of this run, before
    the result folder is replaced; that copy is returned."""
    name = "crash_delivery_merge"
    run = run_scratch(spark, name)
    staged = AR.stage_archives(archives, run, ["units"])
    records = AR.typed_table(staged, "units", with_source=True, with_time=True)
    merged = _written_once(spark, f"{name}/units", D.merge_unit_deliveries(units, records))
    remove_run_folder(spark, run)
    return merged


def units_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each crash's vehicle rows, from the units table and all
    deliveries, with the time it was valid; written as a table."""
    name = "units_version_history"
    run = run_scratch(spark, name)
    staged = AR.stage_archives(_archives(spark, data_dir), run, ["units"])
    records = AR.typed_table(staged, "units", with_time=True)
    history = _written_once(spark, name, D.version_history(_tables(spark, data_dir).units, records))
    remove_run_folder(spark, run)
    return history


def make_casualty_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injuries plus deaths per make as they stood at every moment, from the units
    table through all deliveries; written as a table."""
    name = "make_casualty_history"
    run = run_scratch(spark, name)
    records = AR.typed_table(AR.stage_archives(_archives(spark, data_dir), run, ["units"]), "units", with_time=True)
    history = _written_once(spark, name, D.casualty_history(_tables(spark, data_dir).units, records))
    remove_run_folder(spark, run)
    return history


def analysis_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten answers after every delivery; written as a table.

    What each crash adds to the answers is stored per delivery, so only archives
    that came since the last run are unpacked and counted.  Rejected records and
    unreadable archives are kept beside it.
    """
    name, names = "analysis_history", ["units", "persons", "charges", "damages", "endorsements", "restrictions"]
    home, tables = _stream_home(spark, name, data_dir), _tables(spark, data_dir)

    def delivered(new: dict[str, DataFrame]) -> DataFrame:
        return H.delivered_shares(H.answer_shares(new), new["units"])

    SH.start(spark, home, {t: tables.table(t) for t in names[:4]}, H.answer_shares)
    SH.take_up_new(_archives(spark, data_dir), home, names, delivered)
    run, kept = (run_scratch(spark, name) for _ in range(2))
    shares = SH.stored_shares(spark, home)
    states = write_and_reread(H.delivery_states(shares, SH.taken_up(spark, home).drop("batch_id")), run)
    periods = write_and_reread(H.total_periods(shares, states), kept)
    history = _written_once(spark, name, H.answers_over_time(periods, states, states.count()))
    for folder in (run, kept):
        remove_run_folder(spark, folder)
    return history


def delivery_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which values of vehicle and person records each delivery changed, from what
    to what; written as a table."""
    name, tables = "delivery_changes", _tables(spark, data_dir)
    run = run_scratch(spark, name)
    staged = AR.stage_archives(_archives(spark, data_dir), run, ["units", "persons"])
    units, persons = (AR.typed_table(staged, t, with_time=True) for t in ("units", "persons"))
    changes = D.delivery_changes(tables.units, "units", tables.units, units, units)
    changes = changes.union(D.delivery_changes(tables.units, "persons", tables.persons, units, persons))
    changes = _written_once(spark, name, changes)
    remove_run_folder(spark, run)
    return changes


def age_quantiles_by_make(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age quartiles per make over all deliveries.  Summaries are stored per
    delivery, and only archives without any are unpacked."""
    name = "age_quantiles_by_make"
    stored, run = f"{_stream_home(spark, name, data_dir)}/summaries", run_scratch(spark, name)
    spark.createDataFrame([], X.AGE_SUMMARY_SCHEMA).write.mode("ignore").parquet(stored)
    known = spark.read.schema(X.AGE_SUMMARY_SCHEMA).parquet(stored).select(F.col("source_path").alias("path")).distinct()
    fresh = _archives(spark, data_dir).join(known, "path", "left_anti")
    staged = AR.stage_archives(fresh, run, ["units", "persons"])
    summaries = X.age_summaries(AR.typed_table(staged, "persons"), AR.typed_table(staged, "units"))
    summaries.write.mode("append").parquet(stored)
    remove_run_folder(spark, run)
    return _kept(spark, name, X.age_quantiles(spark.read.schema(X.AGE_SUMMARY_SCHEMA).parquet(stored)))


def _vehicle_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    earlier = spark.read.schema(EARLIER_UNITS).parquet(f"{data_dir.rstrip('/')}/earlier_units.parquet")
    return [_tables(spark, data_dir).units, earlier]


def vehicle_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every vehicle with its crashes over all years, also under mistyped numbers;
    written as a table."""
    name = "vehicle_histories"
    run = run_scratch(spark, name)
    histories = _written_once(spark, name, VH.vehicle_histories(_vehicle_tables(spark, data_dir), run))
    remove_run_folder(spark, run)
    return histories


def linked_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of crashes connected through vehicles that were in several of them."""
    name = "linked_crashes"
    run = run_scratch(spark, name)
    groups = _kept(spark, name, VH.linked_crashes(_vehicle_tables(spark, data_dir), run))
    remove_run_folder(spark, run)
    return groups


def delivery_correction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered archive: crashes delivered, new ones and corrections."""
    units = _tables(spark, data_dir).units

    def derive(staged: DataFrame) -> DataFrame:
        records = AR.typed_table(staged, "units", with_source=True, with_time=True)
        return D.delivery_correction_counts(units, records)

    return _from_staged(spark, data_dir, "delivery_correction_counts", derive, ["units"])


def csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units exported as CSV with a header, read back by header with declared
    types, converted to Parquet; returns the Parquet copy as read again.

    The returned table reads a Parquet copy kept in a folder of this run, so
    it never depends on files a later run replaces; the CSV export and the
    Parquet copy are written to the job's result folder.
    """
    units = _tables(spark, data_dir).units
    csv_path = result_path(spark, "csv_round_trip/csv")
    write_result(units, csv_path, "csv")
    back = read_table(spark, csv_path, "units", fmt="csv")
    final = write_and_reread(back, f"{run_scratch(spark, 'csv_round_trip')}/parquet")
    write_result(final, result_path(spark, "csv_round_trip/parquet"))
    return final


def result_write_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fatal no-airbag top makes written twice per output format into one
    folder each; returns each folder read back, tagged with its format."""
    t = _tables(spark, data_dir)
    plan = A.top_makes_fatal_no_airbag(t.persons, t.units)
    schema = plan.schema
    run = run_scratch(spark, "result_write_overwrite")
    # Rank once; every write copies the ranked rows instead of re-ranking.
    result = write_and_reread(plan, f"{run}/result")
    parts = []
    for fmt in OUTPUT_FORMATS:
        path = f"{run}/{fmt}"
        write_result(result, path, fmt)
        write_result(result, path, fmt)
        back = read_result(spark, path, schema, fmt)
        parts.append(back.selectExpr(f"'{fmt}' AS format", "VEH_MAKE_ID", "count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------- per-crash tables


def crash_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes by their number of vehicle, person, charge and joined rows."""
    t = _tables(spark, data_dir)
    return C.crash_size_profile(t.units, t.persons, t.charges)


def unit_licence_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles per plate state whose driver's licence is from another state."""
    t = _tables(spark, data_dir)
    return C.unit_licence_mismatch(t.units, t.persons)


def crash_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per crash with its counts and circumstances, written as a table."""
    t = _tables(spark, data_dir)
    return _written_once(spark, "crash_summary", C.crash_summary(t.units, t.persons, t.charges, t.damages))


def frequent_circumstances(spark: SparkSession, data_dir: str, least_share: str = "0.02") -> DataFrame:
    """Circumstances that occur together in at least ``least_share`` of all crashes."""
    name, tables = "frequent_circumstances", _tables(spark, data_dir)
    run = run_scratch(spark, name)
    sets = _kept(spark, name, CI.frequent_circumstances({t: tables.table(t) for t in CI.CIRCUMSTANCES}, run, least_share))
    remove_run_folder(spark, run)
    return sets


# ------------------------------------------------------------- streaming


# Files a stream takes per micro-batch.
FILES_PER_BATCH = 64

# Bumped whenever a stream's state or output layout changes, so a new version
# never resumes from a checkpoint written by an older one.
STREAM_LAYOUT = "v3"


def _stream_home(spark: SparkSession, name: str, source: str) -> str:
    """Checkpoint and output home of a stream, one per (job, source folder)."""
    digest = hashlib.sha1(source.encode()).hexdigest()[:16]
    return f"{output_root(spark)}/streams/{STREAM_LAYOUT}/{name}/{digest}"


def streaming_make_casualties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running casualty totals per make over units files arriving in the
    folder; processes what has arrived, resuming from its checkpoint."""
    home = _stream_home(spark, "make_casualties", data_dir)
    units = table_stream(spark, f"{data_dir}/units*.parquet", "units", files_per_batch=FILES_PER_BATCH)
    S.run_complete(S.running_make_casualties(units), f"{home}/table", f"{home}/checkpoint")
    return _kept(spark, "make_casualties", read_result(spark, f"{home}/table", A.make_casualty_totals(_tables(spark, data_dir).units).schema))


def streaming_alcohol_zip_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running alcohol-positive counts per ZIP over arriving persons files."""
    home = _stream_home(spark, "alcohol_zip_counts", data_dir)
    persons = table_stream(spark, f"{data_dir}/persons*.parquet", "persons", files_per_batch=FILES_PER_BATCH)
    aggregate = S.running_alcohol_zip_counts(persons)
    S.run_complete(aggregate, f"{home}/table", f"{home}/checkpoint")
    return _kept(spark, "alcohol_zip_counts", read_result(spark, f"{home}/table", S.running_alcohol_zip_counts(_tables(spark, data_dir).persons).schema))


def archive_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest archive listings arriving in the folder into the six tables,
    each archive once, resuming after a stop; returns the units table."""
    home = _stream_home(spark, "archive_ingest", data_dir)
    stream = archive_stream(spark, f"{data_dir}/archives*.parquet", fmt="parquet", files_per_batch=FILES_PER_BATCH)
    I.ingest_archives(stream, f"{home}/tables", f"{home}/checkpoint")
    return I.ingested_table(spark, f"{home}/tables", "units")


def corrected_casualties_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Injuries plus deaths per make over arriving archives, each crash as its latest
    delivery has it; resumes where it stopped."""
    name = "corrected_casualties_stream"
    home = _stream_home(spark, name, data_dir)

    def derive(new: dict[str, DataFrame]) -> DataFrame:
        return H.casualty_shares(new["units"])

    SH.start(spark, home, {"units": _tables(spark, data_dir).units}, derive)
    stream = archive_stream(spark, f"{data_dir}/archives*.parquet", fmt="parquet", files_per_batch=FILES_PER_BATCH)
    SH.take_up_stream(stream, home, ["units"], derive)
    return _kept(spark, name, H.latest_casualties(SH.stored_shares(spark, home), SH.taken_up(spark, home)))


def delivery_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives, unreadable archives and unit records per UTC arrival day,
    kept up to date over the archive stream."""
    home = _stream_home(spark, "delivery_daily_counts", data_dir)
    stream = archive_stream(spark, f"{data_dir}/archives*.parquet", fmt="parquet", files_per_batch=FILES_PER_BATCH)
    I.delivery_counts_stream(stream, f"{home}/counts", f"{home}/checkpoint")
    return I.delivery_counts(spark, f"{home}/counts")
