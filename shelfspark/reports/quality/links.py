"""Referential integrity checks for foreign keys, which the source database does not enforce."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.amounts import coalesce_zero
from shelfspark.functions.conditions import first_match
from shelfspark.functions.text import null_if_empty
from shelfspark.sources.extract import Extract
from shelfspark.sources.literals import create_literal_df

# Maps each table's foreign key columns to the table or code list kind they reference.
FOREIGN_KEYS = {
    "copies": {
        "bid": "titles",
        "status": "status",
        "branch": "branch",
        "owningbranch": "branch",
        "location": "location",
        "media": "media",
    },
    "titles": {"format": "format"},
    "txlog": {"item": "copies", "patronid": "patrons"},
    "holds": {"bid": "titles", "item": "copies"},
    "order_lines": {"bid": "titles", "vendorcode": "vendor"},
    "notices": {"item": "copies", "patronid": "patrons", "noticebranch": "branch"},
    "title_tags": {"bid": "titles"},
}
FOREIGN_KEY_TARGETS = {
    f"{table}.{column}": target
    for table in FOREIGN_KEYS
    for column, target in FOREIGN_KEYS[table].items()
}
PRIMARY_KEYS = {"titles": "bid", "copies": "item", "patrons": "patronid"}
BLANK = "blank"
ORPHAN = "orphan"
LINKED = "linked"


def check_referential_integrity(tables: Extract) -> DataFrame:
    """Count rows per foreign key (``link``) and ``state``, and per ``value`` for orphans.

    Each table is scanned once for all its foreign keys. Values are aggregated before the join,
    so even a heavily skewed key is looked up only once.
    """
    fk_values = reduce(
        DataFrame.unionByName,
        (_foreign_key_values(tables, table) for table in FOREIGN_KEYS),
    )
    fk_index = F.col("link_number")
    value_counts = (
        fk_values.groupBy(fk_index, "value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("link", F.lit(list(FOREIGN_KEY_TARGETS))[fk_index])
        .withColumn("target", F.lit(list(FOREIGN_KEY_TARGETS.values()))[fk_index])
    )
    state = first_match([(F.isnull("value"), BLANK), (F.col("exists"), LINKED)], ORPHAN)
    target_keys = _referenced_keys(tables).withColumn("exists", F.lit(True))
    return (
        value_counts.join(target_keys, ["target", "value"], "left")
        .withColumn("state", state)
        .groupBy(
            "link",
            "state",
            F.when(F.col("state") == ORPHAN, F.col("value")).alias("value"),
        )
        .agg(F.sum("row_count").alias("row_count"))
    )


def missing_values(findings: DataFrame) -> DataFrame:
    """Return the unmatched foreign key values with their row counts."""
    return findings.where(F.col("state") == ORPHAN).drop("state")


def summary(findings: DataFrame) -> DataFrame:
    """Return total, null and orphan counts per foreign key, including those of empty tables."""

    def sum_row_counts(*states: str) -> Column:
        return coalesce_zero(
            F.sum(F.when(F.col("state").isin(*states), F.col("row_count")))
        )

    all_foreign_keys = [{"link": fk_name} for fk_name in FOREIGN_KEY_TARGETS]
    return (
        findings.unionByName(
            create_literal_df(findings.sparkSession, all_foreign_keys),
            allowMissingColumns=True,
        )
        .groupBy("link")
        .agg(
            sum_row_counts(BLANK, ORPHAN, LINKED).alias("total_rows"),
            sum_row_counts(BLANK).alias("null_rows"),
            sum_row_counts(ORPHAN).alias("orphan_rows"),
            F.count("value").alias("orphan_values"),
        )
    )


def _foreign_key_values(tables: Extract, table: str) -> DataFrame:
    fk_structs = (
        F.struct(
            F.lit(list(FOREIGN_KEY_TARGETS).index(f"{table}.{column}")).alias(
                "link_number"
            ),
            null_if_empty(F.col(column).cast("string")).alias("value"),
        )
        for column in FOREIGN_KEYS[table]
    )
    return tables.table(table).select(F.inline(F.array(*fk_structs)))


def _referenced_keys(tables: Extract) -> DataFrame:
    codes = tables.code_lists.where(~F.col("kind").isin(*PRIMARY_KEYS)).select(
        "kind", "code"
    )
    primary_keys = (
        tables.table(table).select(F.lit(table), F.col(key).cast("string"))
        for table, key in PRIMARY_KEYS.items()
    )
    return reduce(DataFrame.union, primary_keys, codes).toDF("target", "value")
