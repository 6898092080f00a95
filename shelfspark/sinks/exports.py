"""Human-readable text exports: delimited reports, parameter records and print files."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.functions.cells import join_cells
from shelfspark.functions.conditions import ColumnOrName, as_column
from shelfspark.functions.text import nullify_empty_strings
from shelfspark.operators.ordering import sort_balanced
from shelfspark.sinks.versions import VersionedFolder
from shelfspark.sources.literals import create_literal_df

# Spreadsheet-compatible CSV: escape quotes by doubling them and preserve whitespace.
CSV_OPTIONS = {
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(
    df: DataFrame, path: str, header: bool = True, partition_by: Sequence[str] = ()
) -> str:
    """Publish ``df`` as CSV, with nulls as empty cells, and return the output folder.

    An unpartitioned export includes its header even when there are no rows.
    """
    writer = df.write.format("csv").partitionBy(list(partition_by))
    writer.options(
        **CSV_OPTIONS, header=header, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    return VersionedFolder(df.sparkSession, path).publish(writer)


def export_text(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> str:
    """Publish a single string column as plain text and return the output folder."""
    writer = df.write.format("text").partitionBy(list(partition_by))
    return VersionedFolder(df.sparkSession, path).publish(writer)


def export_lists(
    df: DataFrame,
    list_names: DataFrame,
    columns: Mapping[str, ColumnOrName],
    order_by: Sequence[str],
    path: str,
) -> str:
    """Publish a sorted, delimited list for each of ``list_names`` and return the output folder.

    The only column of ``list_names`` is also the partition column of ``df``. Each list gets its own
    subfolder and a header made of the keys of ``columns``, even if it has no rows. Nulls sort last
    and ties are broken by cell text. A long list may span multiple files, in filename order.
    """
    (partition_col,), cell_cols = list_names.columns, [
        f"_cell{index}" for index in range(len(columns))
    ]
    values = (as_column(column).cast("string") for column in columns.values())
    body = nullify_empty_strings(df).select(partition_col, F.lit(1), *values, *order_by)
    headers = list_names.select(partition_col, F.lit(0), *map(F.lit, columns)).toDF(
        partition_col, "_part", *cell_cols
    )
    sorted_df = _sort_with_headers(body, headers, order_by)
    return export_text(
        sorted_df.select(partition_col, join_cells(cell_cols).alias("value")),
        path,
        [partition_col],
    )


def export_records(
    df: DataFrame,
    list_names: DataFrame,
    header: Sequence[str],
    record: ColumnOrName,
    order_by: Sequence[ColumnOrName],
    path: str,
) -> str:
    """Publish pre-serialized rows in the same layout as ``export_lists``, breaking ties by ``record``.

    This avoids serializing a row again for every list it appears in.
    """
    (partition_col,), sort_keys = list_names.columns, [
        f"_order{index}" for index in range(len(order_by))
    ]
    header_line = join_cells(map(F.lit, header))
    headers = list_names.select(partition_col, F.lit(0), header_line).toDF(
        partition_col, "_part", "value"
    )
    sorted_df = _sort_with_headers(
        df.select(partition_col, F.lit(1), record, *order_by), headers, sort_keys
    )
    return export_text(sorted_df.select(partition_col, "value"), path, [partition_col])


def export_parameters(
    spark: SparkSession, records: Sequence[Mapping[str, object]], path: str
) -> str:
    """Publish a report's parameters as JSON Lines and return the output folder."""
    lines = [{"value": json.dumps(record, default=str)} for record in records]
    return export_text(create_literal_df(spark, lines), path)


def _sort_with_headers(
    body: DataFrame, headers: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Sort each list, header first. ``body`` must have the ``headers`` columns, then the sort keys."""
    partition_col, section_col, *text_cols = headers.columns
    records = body.toDF(*headers.columns, *order_by).unionByName(
        headers, allowMissingColumns=True
    )
    return sort_balanced(
        records,
        partition_col,
        section_col,
        *map(F.asc_nulls_last, [*order_by, *text_cols]),
    )
