"""crashlens: road-crash analytics on Spark.

Loads the crash tables (units, persons, charges, damages, endorsements,
restrictions) from Parquet, CSV or zipped CSV deliveries, answers the crash
analyses as lazy DataFrame plans, and writes their results and a combined
report.  Every query is a function of DataFrames built from built-in Spark
operators; the only Python on executors is the zip/CSV unpacking of archives.
"""

from crashlens.schema import IGNORE_CODES, TABLE_SCHEMAS
from crashlens.sources.tables import CrashTables, load_tables

__all__ = ["IGNORE_CODES", "TABLE_SCHEMAS", "CrashTables", "load_tables"]
