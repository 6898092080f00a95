"""Structured Streaming job that aggregates order lines into vendor totals."""

from pyspark.sql import DataFrame, SparkSession

from shelfspark.functions.conditions import all_not_null
from shelfspark.operators.joins import join_code_lookup
from shelfspark.reports.vendors import spending
from shelfspark.reports.vendors.spending import VendorRules
from shelfspark.sinks.tables import KeyedTable
from shelfspark.sources.extract import Extract
from shelfspark.streaming.feeds import ParquetStreamSource, run_available


class LiveVendorTotals:
    """Maintains encumbered and spent totals by fund year and vendor family.

    Running totals are held in streaming state. Each micro-batch upserts the updated totals rather
    than deltas, so replays are idempotent.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: VendorRules = VendorRules()
    ):
        self._spark = spark
        self._folder = folder
        self._rules = rules
        schema = "fund_year string, vendor string, encumbered decimal(18,2), spent decimal(18,2)"
        self._totals = KeyedTable(
            spark, f"{folder}/totals", schema, key=["fund_year", "vendor"]
        )

    def run(self, source: ParquetStreamSource, tables: Extract) -> None:
        """Aggregate all available order lines for the vendors listed in ``tables``."""
        order_lines = spending.with_amounts(
            source.stream(self._spark, "order_lines"), self._rules
        )
        totals = (
            join_code_lookup(
                order_lines.where(spending.has_amount()),
                tables.code_lists,
                "vendor",
                "vendorcode",
            )
            .withColumn("fund_year", spending.fund_year())
            .where(all_not_null("fund_year"))
            .groupBy("fund_year", spending.vendor_family(self._rules).alias("vendor"))
            .agg(*spending.amount_aggregates())
        )
        writer = totals.writeStream.outputMode("update")
        writer.foreachBatch(lambda batch_df, _: self._totals.upsert(batch_df))
        run_available(self._spark, self._folder, totals=writer)

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._totals.read()
