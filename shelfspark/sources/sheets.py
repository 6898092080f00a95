"""Read delimited spreadsheet exports, preserving row positions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.amounts import MONEY, coalesce_zero, parse_amount
from shelfspark.functions.cells import split_cells
from shelfspark.functions.conditions import all_of
from shelfspark.operators.ordering import with_row_number
from shelfspark.sources.records import find_records
from shelfspark.sources.schemas import SCHEMAS

LEDGER_FIRST_ROW = 3
LEDGER_CELL_COLUMNS = SCHEMAS["vendor_ledger"].names[1:]
LEDGER_AMOUNT_COLUMNS = LEDGER_CELL_COLUMNS[2:]
BUDGET_AMOUNT_COLUMNS = LEDGER_AMOUNT_COLUMNS[:4]


def read_sheet(spark: SparkSession, path: str, per: Sequence[str] = ()) -> DataFrame:
    """Read all sheet rows, including blank ones, as a 1-based ``row_no`` and a ``cells`` array.

    Large files are read in parallel, and quoted cells may span lines. A stray quote is treated as
    literal text and does not merge rows. Files in a directory are concatenated in filename order;
    ``per`` lists the partition columns of a directory that holds several sheets.
    """
    records = find_records(spark.read.text(path, lineSep="\n"))
    numbered_df = with_row_number(records, per, ["file", "line"], "row_no")
    cells = split_cells(F.regexp_replace("record", r"\r\z", ""))
    return numbered_df.select(*per, "row_no", cells.alias("cells"))


def read_identifier_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the first column of a sheet into the ``isbn_probes`` schema.

    Values are kept as strings to preserve leading zeros.
    """
    return read_sheet(spark, path).select("row_no", F.get("cells", 0).alias("raw_isbn"))


def read_ledger_sheet(
    spark: SparkSession, path: str, first_row: int = LEDGER_FIRST_ROW
) -> DataFrame:
    """Read a nine-column budget sheet export into the ``vendor_ledger`` schema."""
    return ledger_rows(read_sheet(spark, path), first_row)


def ledger_cell(name: str) -> Column:
    """Return the raw cell text for one of the ``LEDGER_CELL_COLUMNS``."""
    return F.get("cells", LEDGER_CELL_COLUMNS.index(name))


def balance_formula() -> Column:
    """Build the standard formula that staff use in the balance cell of row ``row_no``."""
    return F.format_string("=(C%1$d+D%1$d+E%1$d+F%1$d)-G%1$d", "row_no")


def ledger_rows(sheet_df: DataFrame, first_row: int = LEDGER_FIRST_ROW) -> DataFrame:
    """Parse budget sheet rows, starting at ``first_row``, into the ``vendor_ledger`` schema.

    Amounts may be plain or formatted numbers. A balance may also be a formula: the row's
    ``balance_formula`` is evaluated, and any other yields null until a refresh recomputes it.

    Any other unparseable amount, or a wrong cell count, fails the job, because silently treating
    a budget as blank would produce an incorrect balance.
    """
    cells = {name: ledger_cell(name) for name in LEDGER_CELL_COLUMNS}
    parsed = cells | {name: parse_amount(cells[name]) for name in LEDGER_AMOUNT_COLUMNS}
    parseable = {
        name: (F.trim(cells[name]) == "") | parsed[name].isNotNull() for name in cells
    }
    parseable["balance"] |= F.trim(cells["balance"]).startswith("=")

    is_standard_formula = (
        F.upper(F.regexp_replace(cells["balance"], r"[\s$]", "")) == balance_formula()
    )
    balance = sum(
        coalesce_zero(parsed[name]) for name in BUDGET_AMOUNT_COLUMNS
    ) - coalesce_zero(parsed["spent"])
    parsed["balance"] = F.when(is_standard_formula, balance.cast(MONEY)).otherwise(
        parsed["balance"]
    )

    has_valid_count = (F.size("cells") == len(cells)) | (
        F.size(F.array_compact("cells")) == 0
    )
    is_valid = has_valid_count & all_of(
        cells[name].isNull() | parseable[name] for name in cells
    )
    error_message = F.format_string("row %d of the ledger sheet is malformed", "row_no")
    row = F.struct(*(value.alias(name) for name, value in parsed.items()))
    validated_row = F.when(is_valid, row).otherwise(F.raise_error(error_message))
    return sheet_df.where(F.col("row_no") >= first_row).select(
        "row_no", F.inline(F.array(validated_row))
    )
