"""Load delimited text exports into typed tables."""

import re
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from shelfspark.functions.cells import has_malformed_quote, split_cells
from shelfspark.functions.conditions import all_of, first_match
from shelfspark.sinks.tables import publish_table
from shelfspark.sources.records import MAX_RECORD_LINES, find_records

# Maps each column name to {raw value: replacement}. A replacement of None is an empty cell.
Corrections = Mapping[str, Mapping[str, str | None]]

_LINEAGE_COLUMNS = {"raw_text": "record", "source_file": "file", "source_line": "line"}


@dataclass(frozen=True)
class Import:
    """The valid and quarantined rows produced by a load.

    ``quarantined`` has the typed columns, null where parsing failed, plus the first ``bad_column``,
    a ``reason``, and the row's ``raw_text``, ``source_file`` and ``source_line``.
    """

    readable: DataFrame
    quarantined: DataFrame
    line_end: str = "\n"

    def problems(self) -> DataFrame:
        """Summarize quarantined rows by ``reason``, ``bad_column`` and ``bad_text``.

        Each group has a ``rows`` count and the file and line of its first occurrence. A few values,
        such as ``n/a`` for a price, usually account for most quarantined rows.
        """
        cells = split_cells("raw_text")
        indexed_columns = enumerate(self.readable.columns)
        bad_text = first_match(
            (F.col("bad_column") == name, F.get(cells, i))
            for i, name in indexed_columns
        )
        first_occurrence = F.min(F.struct("source_file", "source_line")).alias("first")
        return (
            self.quarantined.groupBy("reason", "bad_column", bad_text.alias("bad_text"))
            .agg(F.count("*").alias("rows"), first_occurrence)
            .select("reason", "bad_column", "bad_text", "rows", "first.*")
        )

    def readmit(
        self,
        out_dir: str,
        corrections: Corrections,
        quotes_as_text: bool = False,
        release_enclosed: bool | None = None,
    ) -> "Import":
        """Reprocess quarantined rows with ``corrections`` and return the updated ``Import``.

        The output goes to a new directory; neither the source files nor the valid rows are scanned.
        With ``quotes_as_text``, a stray quote is treated as a literal character. Rows that still
        fail remain quarantined with their original text and lineage and an updated reason.

        ``release_enclosed`` resolves ambiguous records whose quotes may span several rows: if true,
        each line becomes a separate row; if false, the quoted text is parsed as one multiline cell.
        """
        if unknown_columns := corrections.keys() - self.readable.columns:
            raise ValueError(
                f"no such column to correct: {', '.join(sorted(unknown_columns))}"
            )
        records = self.quarantined.select(*_LINEAGE_COLUMNS).toDF(
            *_LINEAGE_COLUMNS.values()
        )
        schema = self.readable.schema
        is_ambiguous = _may_contain_multiple_rows(schema, self.line_end)
        if release_enclosed:
            records = _explode_record_lines(records, is_ambiguous, self.line_end)
        is_unresolved = is_ambiguous & F.lit(release_enclosed is None)
        parsed_df = _parse_records(
            records, schema, is_unresolved, corrections, quotes_as_text
        )
        recovered_df, quarantined_df = _store(parsed_df, schema, out_dir)
        return Import(self.readable.union(recovered_df), quarantined_df, self.line_end)


def import_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType,
    out_dir: str,
    line_end: str = "\n",
    max_record_lines: int = MAX_RECORD_LINES,
) -> Import:
    """Load delimited files with a header into ``out_dir``, quarantining malformed rows.

    The load fails if a header does not match ``schema``. An invalid value, a wrong cell count or
    a stray quote only quarantines the affected row. Empty cells become null, and empty lines are
    skipped. Multiline cells are supported, and files of any size are read in parallel.

    A stray quote can pair with a later one, such as an inch mark, and merge several rows into one
    well-formed record. A record whose lines all parse as rows is therefore quarantined as a whole.
    """
    text_df = spark.read.text(path, lineSep=line_end).select("value")
    records = find_records(text_df, len(schema), line_end, max_record_lines)

    expected_header = F.lit([name.lower() for name in schema.names])
    matches_header = split_cells(F.lower("record")).eqNullSafe(expected_header)
    if (
        invalid_header := records.where(F.col("is_first") & ~matches_header)
        .select("file")
        .first()
    ):
        columns = ", ".join(schema.names)
        raise ValueError(
            f"{invalid_header.file}: the header does not conform to the columns {columns}"
        )

    data_records = records.where(~F.col("is_first") & (F.col("record") != ""))
    parsed_df = _parse_records(
        data_records,
        schema,
        _may_contain_multiple_rows(schema, line_end),
        {},
        quotes_as_text=False,
    )
    return Import(*_store(parsed_df, schema, out_dir), line_end)


def _store(
    parsed_df: DataFrame, schema: StructType, out_dir: str
) -> tuple[DataFrame, DataFrame]:
    stored_df = publish_table(parsed_df, out_dir, partition_by=["verdict"])
    is_valid = F.col("verdict") == "readable"
    valid_df = stored_df.where(is_valid)
    quarantined_df = stored_df.where(~is_valid)
    return valid_df.select(schema.names), quarantined_df.drop("verdict")


def _split_record_lines(line_end: str) -> Column:
    return F.split("record", re.escape(line_end))


def _may_contain_multiple_rows(schema: StructType, line_end: str) -> Column:
    """Check whether a record's lines all parse as rows and yield more typed values than it does.

    Any text is valid in a string column, so the quotes must enclose a value of another type, such
    as a number or a date.
    """
    types = {
        i: f.dataType
        for i, f in enumerate(schema)
        if not isinstance(f.dataType, StringType)
    }

    def has_typed_value(cells: Column, index: int) -> Column:
        return (
            F.btrim(F.get(cells, index), F.lit('"')).try_cast(types[index]).isNotNull()
        )

    def is_valid_row(cells: Column) -> Column:
        cell_checks = (
            F.get(cells, i).isNull() | has_typed_value(cells, i) for i in types
        )
        return (F.size(cells) == len(schema)) & all_of(cell_checks)

    def add_value_count(acc: Column, cells: Column) -> Column:
        return sum((has_typed_value(cells, i).cast("int") for i in types), acc)

    rows = F.transform(F.array_remove(_split_record_lines(line_end), ""), split_cells)
    has_more_values = F.aggregate(rows, F.lit(0), add_value_count) > add_value_count(
        F.lit(0), split_cells("record")
    )
    return (
        F.col("record").contains(line_end)
        & F.forall(rows, is_valid_row)
        & has_more_values
    )


def _explode_record_lines(
    records: DataFrame, should_split: Column, line_end: str
) -> DataFrame:
    parts = F.when(should_split, _split_record_lines(line_end)).otherwise(
        F.array("record")
    )
    lines = records.select(
        "file", "line", F.posexplode(parts).alias("offset", "record")
    )
    return lines.withColumn("line", F.col("line") + F.col("offset")).where(
        F.col("record") != ""
    )


def _apply_corrections(cell: Column, replacements: Mapping[str, str | None]) -> Column:
    return first_match(((cell == old, new) for old, new in replacements.items()), cell)


def _parse_records(
    records: DataFrame,
    schema: StructType,
    is_ambiguous: Column,
    corrections: Corrections,
    quotes_as_text: bool,
) -> DataFrame:
    cells = {
        name: _apply_corrections(F.get("cells", i), corrections.get(name, {}))
        for i, name in enumerate(schema.names)
    }
    values = (
        cells[field.name].try_cast(field.dataType).alias(field.name) for field in schema
    )
    cast_failed = {
        name: cells[name].isNotNull() & F.col("row")[name].isNull() for name in cells
    }
    reason = first_match(
        [
            (has_malformed_quote("record") & F.lit(not quotes_as_text), "stray quote"),
            (is_ambiguous, "quotes may enclose rows"),
            (F.size("cells") != len(schema), f"expected {len(schema)} cells"),
            *(
                (cast_failed[f.name], f"{f.name} is no {f.dataType.simpleString()}")
                for f in schema
            ),
        ]
    )
    is_invalid = F.col("reason").isNotNull()
    return (
        records.withColumn("cells", split_cells("record"))
        .withColumn("row", F.struct(*values))
        .withColumn("reason", reason)
        .select(
            "row.*",
            first_match((failed, name) for name, failed in cast_failed.items()).alias(
                "bad_column"
            ),
            "reason",
            *(
                F.when(is_invalid, F.col(column)).alias(name)
                for name, column in _LINEAGE_COLUMNS.items()
            ),
            F.when(is_invalid, "quarantined").otherwise("readable").alias("verdict"),
        )
    )
