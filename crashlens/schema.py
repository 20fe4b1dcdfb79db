"""Column names and types of the crash tables, and the placeholder codes.

The tables carry no declared keys: every table may repeat rows and keys, and
a child row need not have a parent.  ``CRASH_ID`` is the only join key the
analyses use.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Placeholder codes the crash extracts use for "not recorded".  Note the two
# spaces after OTHER.
IGNORE_CODES: tuple[str, ...] = (
    "NA",
    "Unknown",
    "Other",
    "UN",
    "OTHER  (EXPLAIN IN NARRATIVE)",
    "UNKNOWN",
    "NULL",
    "NOT REPORTED",
)

_S, _I, _L = StringType(), IntegerType(), LongType()


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


UNITS = _struct(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("UNIT_DESC_ID", _S),
    ("VEH_MOD_YEAR", _I),
    ("VIN", _S),
    ("VEH_MAKE_ID", _S),
    ("VEH_MOD_ID", _S),
    ("VEH_BODY_STYL_ID", _S),
    ("VEH_COLOR_ID", _S),
    ("VEH_LIC_STATE_ID", _S),
    ("VEH_DMAG_SCL_1_ID", _S),
    ("VEH_DMAG_SCL_2_ID", _S),
    ("FIN_RESP_TYPE_ID", _S),
    ("TOT_INJRY_CNT", _I),
    ("DEATH_CNT", _I),
)

PERSONS = _struct(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("PRSN_NBR", _I),
    ("PRSN_TYPE_ID", _S),
    ("PRSN_AGE", _I),
    ("PRSN_GNDR_ID", _S),
    ("PRSN_ETHNICITY_ID", _S),
    ("PRSN_INJRY_SEV_ID", _S),
    ("PRSN_AIRBAG_ID", _S),
    ("PRSN_ALC_RSLT_ID", _S),
    ("DRVR_LIC_TYPE_ID", _S),
    ("DRVR_LIC_CLS_ID", _S),
    ("DRVR_LIC_STATE_ID", _S),
    ("DRVR_ZIP", _S),
)

CHARGES = _struct(
    ("CRASH_ID", _L),
    ("UNIT_NBR", _I),
    ("PRSN_NBR", _I),
    ("CHARGE", _S),
    ("CITATION_NBR", _S),
)

DAMAGES = _struct(("CRASH_ID", _L), ("DAMAGED_PROPERTY", _S))

ENDORSEMENTS = _struct(("CRASH_ID", _L), ("UNIT_NBR", _I), ("DRVR_LIC_ENDORS_ID", _S))

RESTRICTIONS = _struct(("CRASH_ID", _L), ("UNIT_NBR", _I), ("DRVR_LIC_RESTRIC_ID", _S))

# Declared schema of every crash table, by table name.
TABLE_SCHEMAS: dict[str, StructType] = {
    "units": UNITS,
    "persons": PERSONS,
    "charges": CHARGES,
    "damages": DAMAGES,
    "endorsements": ENDORSEMENTS,
    "restrictions": RESTRICTIONS,
}

# CSV member of a delivered archive that feeds each table.
ARCHIVE_MEMBERS: dict[str, str] = {
    "charges": "Data/Charges_use.csv",
    "damages": "Data/Damages_use.csv",
    "endorsements": "Data/Endorse_use.csv",
    "persons": "Data/Primary_Person_use.csv",
    "units": "Data/Units_use.csv",
    "restrictions": "Data/Restrict_use.csv",
}

# Vehicles of earlier years' crashes; columns as in ``units``.
EARLIER_UNITS = StructType(
    [TABLE_SCHEMAS["units"][c] for c in ("CRASH_ID", "UNIT_NBR", "VIN", "VEH_MAKE_ID", "VEH_MOD_ID", "VEH_MOD_YEAR", "VEH_COLOR_ID")]
)

# Schema of a delivered-archive listing, as Spark's binaryFile source reads it.
ARCHIVES = StructType(
    [
        StructField("path", StringType(), False),
        StructField("modificationTime", TimestampType(), False),
        StructField("length", LongType(), False),
        StructField("content", BinaryType(), False),
    ]
)


def column_names(table: str) -> list[str]:
    return TABLE_SCHEMAS[table].fieldNames()
