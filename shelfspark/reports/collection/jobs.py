"""Report jobs that identify copies to weed or replace."""

from collections.abc import Collection, Mapping
from dataclasses import asdict
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfspark.defaults import RUN_TIME
from shelfspark.functions.text import null_if_empty
from shelfspark.operators.joins import attach, join_code_lookup
from shelfspark.operators.membership import BloomKeyFilter
from shelfspark.reports.collection import catalogue, saved_forms, shelves, weeding
from shelfspark.reports.collection.forms import CheckForm, DateRange
from shelfspark.reports.collection.weeding import Limits, Rule
from shelfspark.reports.holds.rules import HoldRules
from shelfspark.sinks.exports import (
    CSV_OPTIONS,
    export_csv,
    export_parameters,
    export_records,
    export_text,
)
from shelfspark.sinks.workspace import materialize, new_temp_path
from shelfspark.sources.extract import Extract, requires_tables

SHELF_AUDIT_FORM = CheckForm(
    creationdate=DateRange(date(2005, 11, 1), date(2018, 11, 1)),
    statusdate=DateRange(start=date(2016, 1, 1)),
    status=("S", "C", "SM"),
    branch=(3, 4, 6, 10),
    media=range(1, 12),
)


@requires_tables("copies", "titles", "txlog", "code_lists")
def collection_check(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    form: CheckForm = CheckForm(),
    last_checkouts_dir: str | None = None,
) -> DataFrame:
    """List catalogued copies with their usage and a flag suggesting withdrawal or replacement.

    The report is exported as CSV along with the form's parameters. If ``last_checkouts_dir`` is
    set, checkouts are read from that ``LastCheckouts`` stream directory instead of the log.
    """
    tables = Extract(spark, data_dir)
    checkouts = _load_checkouts(spark, tables, last_checkouts_dir)
    report = materialize(_build_check_report(tables, checkouts, form, as_of))
    _export_with_parameters(
        report, form, as_of, out_dir or new_temp_path(spark, "collection_check")
    )
    return report


@requires_tables("collection_forms", "copies", "titles", "txlog", "code_lists")
def collection_check_many_forms(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    forms: Mapping[str, CheckForm] | None = None,
    last_checkouts_dir: str | None = None,
) -> DataFrame:
    """Evaluate all saved forms, or the given ``forms``, in one pass over the copies and the log.

    The first column is ``form_id`` for saved forms, or ``form`` (the name) for ``forms``. For each
    valid form, a report with a header and the parameters used are exported to separate directories.
    Forms with an out-of-range limit are skipped and written to ``rejected`` with the reason.
    """
    tables = Extract(spark, data_dir)
    key = "form" if forms else "form_id"
    forms_df = (
        saved_forms.forms_to_dataframe(spark, forms)
        if forms
        else tables.collection_forms
    )
    forms_df = saved_forms.normalize_forms(forms_df)
    valid_forms = forms_df.where(F.isnull("problem")).drop("problem")
    copies = catalogue.build_copy_details(
        tables, _load_checkouts(spark, tables, last_checkouts_dir)
    )
    matches = saved_forms.apply_forms(
        catalogue.with_report_columns(copies),
        valid_forms,
        key,
        tables.code_lists,
        as_of,
        ["shown", "record"],
    )
    report = matches.select(key, "shown.*", "flag")

    export_dir = out_dir or new_temp_path(spark, "collection_check_many_forms")
    # Reuse each copy's serialized record: only the flag varies by form, and it never needs quoting.
    record = F.concat("record", F.lit(","), F.coalesce("flag", F.lit("")))
    header = report.drop(key).columns
    sort_keys = [F.col("shown.bid").cast("string"), "shown.item"]
    export_records(
        matches,
        valid_forms.select(key),
        header,
        record,
        sort_keys,
        f"{export_dir}/report",
    )
    params_json = F.to_json(
        F.struct(F.lit(str(as_of)).alias("as_of"), *valid_forms.columns)
    )
    params_df = valid_forms.select(key, params_json).repartition(
        spark.sparkContext.defaultParallelism
    )
    export_text(params_df, f"{export_dir}/parameters", partition_by=[key])
    rejection_reasons = forms_df.select(key, "staff", F.col("problem").alias("reason"))
    export_csv(rejection_reasons.where(F.isnotnull("reason")), f"{export_dir}/rejected")
    return report


@requires_tables("copies", "titles", "code_lists")
def collection_form_filter(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    *,
    as_of: datetime = RUN_TIME,
    form: CheckForm = SHELF_AUDIT_FORM,
) -> DataFrame:
    """Filter copies by a form and export them, without requiring matching titles or codes."""
    copies = _copies_for_rules(Extract(spark, data_dir), form.filters)
    selected = copies.where(form.selects(as_of)).select(
        "item",
        "bid",
        "status",
        "branch",
        "location",
        "media",
        "creationdate",
        "statusdate",
        "editdate",
    )
    _export_with_parameters(
        selected, form, as_of, out_dir or new_temp_path(spark, "collection_form_filter")
    )
    return selected


@requires_tables("copies", "txlog", "titles", "code_lists")
def weeding_flags_custom(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = RUN_TIME,
    rules: Collection[Rule] = (Rule.CONSTANT_USE, Rule.OLD_BUT_ACTIVE, Rule.INACTIVE),
    limits: Limits = Limits(idle_months=18, owned_years=5, checkouts_per_year=25),
) -> DataFrame:
    """Flag all copies using custom rules and limits, exposing flags that other rules override."""
    tables = Extract(spark, data_dir)
    copies = _copies_for_rules(tables, rules)
    return catalogue.with_last_circ(
        copies, catalogue.extract_checkouts(tables.txlog)
    ).select(
        "item",
        F.to_date("last_circ").alias("last_circ"),
        F.to_date("creationdate").alias("created"),
        weeding.flag(rules, limits, as_of).alias("flag"),
    )


@requires_tables("copies", "txlog")
def last_checkout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each copy's latest checkout time from the log, falling back to its status date."""
    tables = Extract(spark, data_dir)
    checkouts = catalogue.extract_checkouts(tables.txlog)
    return catalogue.with_last_circ(tables.copies, checkouts).select(
        "item", "bid", "last_circ"
    )


@requires_tables("copies", "titles")
def old_and_out(
    spark: SparkSession, data_dir: str, *, as_of: datetime = RUN_TIME, years: int = 10
) -> DataFrame:
    """Find copies of old publications that are on loan or on hold and may need a new edition."""
    tables = Extract(spark, data_dir)
    return (
        attach(tables.copies, tables.titles, "bid")
        .where(weeding.passes(Rule.OLD_AND_OUT, Limits(published_years=years), as_of))
        .withColumn("pub_date", catalogue.year_start(catalogue.publication_year()))
        .withColumn("years_old", weeding.years_since("pub_date", as_of))
        .select("item", "bid", "branch", "status", "pub_date", "years_old")
    )


@requires_tables("copies")
def inactive_items(
    spark: SparkSession, data_dir: str, *, as_of: datetime = RUN_TIME, months: int = 36
) -> DataFrame:
    """Find copies whose status has not changed for at least ``months``."""
    return (
        Extract(spark, data_dir)
        .copies.where(weeding.passes(Rule.INACTIVE, Limits(idle_months=months), as_of))
        .withColumn("months_idle", weeding.months_since("statusdate", as_of))
        .select("item", "bid", "branch", "status", "statusdate", "months_idle")
    )


@requires_tables("copies")
def long_owned(
    spark: SparkSession, data_dir: str, *, as_of: datetime = RUN_TIME, years: int = 10
) -> DataFrame:
    """Find copies that the library has owned for at least ``years``."""
    return (
        Extract(spark, data_dir)
        .copies.where(
            weeding.passes(Rule.OLD_BUT_ACTIVE, Limits(owned_years=years), as_of)
        )
        .withColumn("years_owned", weeding.years_since("creationdate", as_of))
        .select("item", "bid", "branch", "creationdate", "years_owned")
    )


@requires_tables("copies", "titles")
def heavily_used(
    spark: SparkSession, data_dir: str, *, checkouts: int = 100
) -> DataFrame:
    """List copies with at least ``checkouts`` loans, which are likely worn out, and their price."""
    tables = Extract(spark, data_dir)
    is_heavily_used = weeding.passes(
        Rule.HEAVY_USE, Limits(checkouts=checkouts), RUN_TIME
    )
    titles = tables.titles.select("bid", null_if_empty("title").alias("title"))
    return attach(tables.copies.where(is_heavily_used), titles, "bid", "left").select(
        "item", "bid", "title", "branch", "cumulativehistory", "price"
    )


@requires_tables("copies")
def constantly_used(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = RUN_TIME,
    per_year: int = 15,
) -> DataFrame:
    """Find copies that average at least ``per_year`` checkouts per year owned."""
    checkout_rate = F.try_divide(
        "cumulativehistory", weeding.years_since("creationdate", as_of)
    )
    return (
        Extract(spark, data_dir)
        .copies.where(
            weeding.passes(
                Rule.CONSTANT_USE, Limits(checkouts_per_year=per_year), as_of
            )
        )
        .withColumn("circs_per_year", checkout_rate)
        .select(
            "item",
            "bid",
            "branch",
            "cumulativehistory",
            "creationdate",
            "circs_per_year",
        )
    )


@requires_tables("copies", "titles", "txlog", "code_lists")
def flag_categories(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = RUN_TIME,
    form: CheckForm = CheckForm(),
) -> DataFrame:
    """Aggregate the collection check into copy count and value by branch and colour category."""
    tables = Extract(spark, data_dir)
    checkouts = catalogue.extract_checkouts(tables.txlog)
    return shelves.category_totals(_build_check_report(tables, checkouts, form, as_of))


@requires_tables("copies")
def stock_bands(
    spark: SparkSession, data_dir: str, *, areas_file: str | None = None
) -> DataFrame:
    """Classify each branch's shelving areas as high or low demand, by turnover and by stock level.

    ``areas_file`` is an optional CSV file with a header and precomputed ``turnover`` and
    ``stock_level`` columns. If it is omitted, both are computed from the copies.
    """
    if areas_file:
        areas = spark.read.options(**CSV_OPTIONS).csv(areas_file, header=True)
        return shelves.demand_bands(
            areas.withColumn("turnover", F.col("turnover").cast("double"))
        )
    return shelves.demand_bands(shelves.area_turnover(Extract(spark, data_dir).copies))


@requires_tables("copies", "titles")
def collection_age_profile(
    spark: SparkSession, data_dir: str, *, as_of: datetime = RUN_TIME
) -> DataFrame:
    """Summarize the age of the copies in each branch's shelving areas."""
    tables = Extract(spark, data_dir)
    return shelves.age_profile(tables.copies, tables.titles, as_of)


@requires_tables("copies", "holds")
def weeding_conflicts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = RUN_TIME,
    limits: Limits = Limits(),
    rules: HoldRules = HoldRules(),
) -> DataFrame:
    """Find idle copies whose title has holds or would have no holdable copies after weeding."""
    tables = Extract(spark, data_dir)
    return shelves.weeding_conflicts(tables.copies, tables.holds, limits, as_of, rules)


def _load_checkouts(
    spark: SparkSession, tables: Extract, last_checkouts_dir: str | None
) -> DataFrame:
    if last_checkouts_dir is None:
        return catalogue.extract_checkouts(tables.txlog)
    checkout_table = catalogue.last_checkout_table(spark, last_checkouts_dir)
    if not checkout_table.versions.current():
        raise ValueError(f"{last_checkouts_dir} holds no last checkouts")
    return checkout_table.read()


def _build_check_report(
    tables: Extract, checkouts: DataFrame, form: CheckForm, as_of: datetime
) -> DataFrame:
    if form != CheckForm(flags=form.flags, limits=form.limits):
        # Use a Bloom filter to drop the checkouts of excluded copies before the shuffle.
        selected = _copies_for_rules(tables, form.filters).where(form.selects(as_of))
        checkouts = BloomKeyFilter(selected, "item").keep(checkouts, "item")
    copies = catalogue.build_copy_details(tables, checkouts).where(form.selects(as_of))
    return catalogue.format_report(copies.withColumn("flag", form.flag(as_of)), "flag")


def _copies_for_rules(tables: Extract, rules: Collection[Rule]) -> DataFrame:
    """Return all copies, joining the publishing date and status name only if a rule needs them."""
    if Rule.OLD_AND_OUT not in rules:
        return tables.copies
    with_pub_date = attach(
        tables.copies, tables.titles.select("bid", "publishingdate"), "bid", "left"
    )
    return join_code_lookup(
        with_pub_date, tables.code_lists, "status", "status", "left", status_name="name"
    )


def _export_with_parameters(
    report: DataFrame, form: CheckForm, as_of: datetime, out_dir: str
) -> None:
    export_csv(report, f"{out_dir}/report")
    export_parameters(
        report.sparkSession, [{"as_of": as_of, **asdict(form)}], f"{out_dir}/parameters"
    )
