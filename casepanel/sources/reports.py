"""Report-sheet sources: read raw report rows and bind their columns by position.

Sheet headers are unreliable (garbled, dotted, repeated or CJK), so roles
are fixed by position and header names never matter.  Reading with a
declared schema avoids schema inference, which at scale would open the
footers of every file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Stored layout of a report table: twelve sheet cells as text, then lineage.
REPORT_SCHEMA = (
    "report_date STRING, district STRING, new_cases STRING, cumulative_cases STRING, "
    "active_cases STRING, recovered STRING, deaths STRING, tests STRING, "
    "hospitalised STRING, critical STRING, remarks STRING, risk_level STRING, "
    "source_file STRING, sheet_row BIGINT, loaded_at TIMESTAMP_NTZ"
)
SHEET_CELLS = 12
# Positional names of the sheet cells after binding.
CELL_NAMES = [f"c{i}" for i in range(SHEET_CELLS)]
# Where a sheet holds the panel's roles, unless its reader says otherwise; the first four are required.
ROLE_POSITIONS = {"report_date": 0, "district": 1, "daily_new": 2, "cumulative": 3, "active": 4, "risk_level": 11}
# Lineage columns carried next to the cells when present.
LINEAGE = ["source_file", "sheet_row", "loaded_at"]


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_case_reports(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored report table with its declared all-text schema."""
    return spark.read.schema(REPORT_SCHEMA).parquet(path)


def bind_columns(raw: DataFrame, cells: int = SHEET_CELLS, keep: list[str] | None = None) -> DataFrame:
    """Give the first ``cells`` columns the positional names ``c0..c{n-1}`` as text.

    Columns beyond the sheet are dropped, except the names in ``keep``
    (lineage such as ``source_file``), which are carried unchanged.  A
    sheet narrower than ``cells`` keeps only the columns it has, so the
    cleaning step can apply its optional-column defaults.
    """
    width = min(cells, len(raw.columns))
    if width < 4:
        raise ValueError(f"a report sheet needs at least 4 columns, got {len(raw.columns)}")
    keep = keep or []
    # Rename every column by position first, so duplicate or dotted headers are never looked up.
    names = [
        f"c{i}" if i < width else (c if c in keep and raw.columns.count(c) == 1 else f"_extra{i}")
        for i, c in enumerate(raw.columns)
    ]
    renamed = raw.toDF(*names)
    bound = [F.col(f"c{i}").cast("string").alias(f"c{i}") for i in range(width)]
    kept = [F.col(k) for k in keep if k in names[width:]]
    return renamed.select(*bound, *kept)


def bind_roles(raw: DataFrame, positions: dict[str, int], keep: list[str] | None = None) -> DataFrame:
    """Bind a sheet whose columns stand elsewhere: ``positions`` gives the place of each role in ``raw``.

    The result has the cells that cleaning reads, so a sheet with the date
    in its third column needs ``{"report_date": 2, ...}`` and nothing else.
    The active count and the risk level may be left out and then take
    their defaults.  Header names never matter.
    """
    unknown = sorted(set(positions) - set(ROLE_POSITIONS))
    missing = [role for role in list(ROLE_POSITIONS)[:4] if role not in positions]
    outside = {role: i for role, i in positions.items() if not 0 <= i < len(raw.columns)}
    if unknown or missing or outside:
        raise ValueError(f"cannot bind roles: unknown {unknown}, missing {missing}, outside the sheet {outside}")
    kept = {raw.columns.index(k): k for k in keep or [] if raw.columns.count(k) == 1}
    placed = raw.toDF(*[f"_{i}" for i in range(len(raw.columns))])
    cells = [F.col(f"_{i}").cast("string").alias(f"c{ROLE_POSITIONS[role]}") for role, i in positions.items()]
    return placed.select(*cells, *[F.col(f"_{i}").alias(k) for i, k in kept.items()])


def read_bound_reports(spark: SparkSession, path: str) -> DataFrame:
    """Report rows bound by position, with their lineage columns."""
    return bind_columns(read_case_reports(spark, path), keep=LINEAGE)


def read_report_csv(spark: SparkSession, path: str, cells: int = SHEET_CELLS) -> DataFrame:
    """Report sheets exported as CSV: cells ``c0..c{n-1}`` as text, plus ``source_file``.

    The header row is skipped and its text ignored: the declared all-text
    schema is applied by position, so garbled, dotted or repeated headers
    bind the same way.  Rows are split across tasks by file byte ranges.
    """
    schema = ", ".join(f"c{i} STRING" for i in range(cells))
    sheets = (
        spark.read.option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .schema(schema)
        .csv(path)
    )
    return sheets.select(*[f"c{i}" for i in range(cells)], F.col("_metadata.file_path").alias("source_file"))
