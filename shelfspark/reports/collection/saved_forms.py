"""Batch evaluation of collection-check forms.

Forms are rows with the ``collection_forms`` schema, so the query plan does not grow with the number
of forms. They are matched to copies with an equi-join on branch and one other code.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from shelfspark.functions.conditions import all_of, first_match
from shelfspark.functions.dates import to_timestamp_ntz
from shelfspark.operators.joins import attach, broadcast_if_small, is_broadcastable
from shelfspark.reports.collection import weeding
from shelfspark.reports.collection.forms import (
    CHOICE_TYPES,
    DATE_FIELDS,
    MAX_LIMITS,
    CheckForm,
)
from shelfspark.reports.collection.weeding import (
    LIMIT_NAMES,
    Limits,
    Rule,
    PrecomputedMeasures,
)
from shelfspark.sinks.workspace import materialize, session_settings
from shelfspark.sources.schemas import SCHEMAS

# The JVM does not JIT-compile methods above this bytecode size, and whole-stage codegen would
# otherwise fuse all rules into a single method.
_CODEGEN_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

_CHOICES_BY_SELECTIVITY = ("location", "media", "status")
_ANY_CODE = "any"

_SAMPLE_COPIES = 1_000
# Materializing one report row costs roughly as much as evaluating a copy against this many forms.
_EVALUATIONS_PER_STORED_ROW = 50


def forms_to_dataframe(
    spark: SparkSession, forms: Mapping[str, CheckForm]
) -> DataFrame:
    """Convert named forms to a DataFrame with the saved-form schema plus a ``form`` name column."""

    def to_row(form: CheckForm) -> dict:
        row = {name: getattr(form, name) for name in CHOICE_TYPES}
        for name in DATE_FIELDS:
            date_range = getattr(form, name)
            row |= {f"{name}_from": date_range.start, f"{name}_to": date_range.end}
        for rule, limit_name in LIMIT_NAMES.items():
            row[f"{rule.value}_limit"] = getattr(form.limits, limit_name)
            row[f"{rule.value}_flag"] = rule in form.flags
            row[f"{rule.value}_filter"] = rule in form.filters
        return row

    schema = to_arrow_schema(SCHEMAS["collection_forms"]).append(
        pa.field("form", pa.string())
    )
    rows = [{"form": name, **to_row(form)} for name, form in forms.items()]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema))


def normalize_forms(forms: DataFrame) -> DataFrame:
    """Fill nulls with defaults, drop empty codes, and add any validation error as ``problem``."""
    normalized_columns = {
        name: F.coalesce(
            F.filter(name, lambda code: code.cast("string") != ""), F.array()
        )
        for name in CHOICE_TYPES
    }
    error_cases = []
    for rule, name in LIMIT_NAMES.items():
        defaults = {"limit": getattr(Limits(), name), "flag": True, "filter": False}
        for field, default in defaults.items():
            normalized_columns[f"{rule.value}_{field}"] = F.coalesce(
                _rule_field(rule, field), F.lit(default)
            )
        in_range = _rule_field(rule, "limit").between(1, MAX_LIMITS[name])
        error_cases.append((~in_range, f"{name} must be from 1 to {MAX_LIMITS[name]}"))
    return forms.withColumns(normalized_columns).withColumn(
        "problem", first_match(error_cases)
    )


def apply_forms(
    copies: DataFrame,
    forms: DataFrame,
    key: str,
    code_lists: DataFrame,
    as_of: datetime,
    output_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per matching pair of copy and normalized form.

    Rows contain the copy's ``output_columns`` (all by default), the form's ``key`` and a ``flag``.
    Per-copy measures are computed once and materialized, so each form adds only a few comparisons
    and the result can be reused without rescanning ``copies``. The result has a row for every form
    a copy matches, so it is itself materialized only when that is cheaper than recomputing it.
    """
    branch_lookup = code_lists.where(F.col("kind") == "branch")
    all_branches = branch_lookup.agg(
        F.collect_set(F.col("code").try_cast("int"))
    ).scalar()
    branches = F.when(F.size("branch") > 0, F.array_distinct("branch")).otherwise(
        all_branches
    )
    choice_columns = {
        name: f"{name}_choice" for name in CHOICE_TYPES if name != "branch"
    }
    date_bounds = [
        f"{name}_{suffix}" for name in DATE_FIELDS for suffix in ("from", "to")
    ]
    with_timestamps = forms.withColumns(
        {bound: to_timestamp_ntz(bound) for bound in date_bounds}
    )
    renamed = with_timestamps.withColumnsRenamed(choice_columns)
    forms_by_branch = renamed.withColumn("branch", F.explode(branches))
    forms_by_code = materialize(
        forms_by_branch.withColumn(
            "_code", F.explode(_most_selective_codes(choice_columns))
        )
    )

    limits = Limits(
        **{name: _rule_field(rule, "limit") for rule, name in LIMIT_NAMES.items()}
    )
    measures = PrecomputedMeasures()
    conditions = [
        ~_rule_field(rule, "filter") | weeding.passes(rule, limits, as_of, measures)
        for rule in Rule
    ]
    for name, choice_column in choice_columns.items():
        conditions.append(
            (F.size(choice_column) == 0) | F.array_contains(choice_column, F.col(name))
        )
    for name in DATE_FIELDS:
        start = F.col(f"{name}_from")
        end = F.col(f"{name}_to")
        conditions += [
            start.isNull() | (F.col(name) >= start),
            end.isNull() | (F.col(name) < end),
        ]
    flag = weeding.flag(
        {rule: _rule_field(rule, "flag") for rule in Rule}, limits, as_of, measures
    )

    output_columns = output_columns or copies.columns
    required_columns = dict.fromkeys([*output_columns, *CHOICE_TYPES, *DATE_FIELDS])
    with session_settings(copies.sparkSession, _CODEGEN_SETTINGS):
        copy_measures = materialize(copies.select(*required_columns, *measures.columns))
        predicate = all_of(conditions)
        matches = (
            _join_candidate_forms(copy_measures, forms_by_code)
            .where(predicate)
            .select(*output_columns, key, flag.alias("flag"))
        )
        return (
            materialize(matches)
            if _storing_pays(copy_measures, forms_by_code, predicate)
            else matches
        )


def _join_candidate_forms(
    copy_measures: DataFrame, forms_by_code: DataFrame
) -> DataFrame:
    """Join each copy to the forms that match its branch and one of its codes or the wildcard."""
    codes = F.array(
        F.lit(_ANY_CODE),
        *(_code(name, F.col(name)) for name in _CHOICES_BY_SELECTIVITY),
    )
    copies_by_code = copy_measures.withColumn("_code", F.explode(codes))
    return attach(
        copies_by_code, broadcast_if_small(forms_by_code), ["branch", "_code"]
    )


def _storing_pays(
    copy_measures: DataFrame, forms_by_code: DataFrame, predicate: Column
) -> bool:
    """Return whether materializing the matches is cheaper than recomputing them for each use.

    This holds if the join needs a shuffle or the forms match few rows. Selectivity is estimated
    from a sample of copies, which affects only the execution plan and never the result.
    """
    if not is_broadcastable(forms_by_code):
        return True
    sample_pairs = _join_candidate_forms(
        copy_measures.coalesce(1).limit(_SAMPLE_COPIES), forms_by_code
    )
    candidate_count, match_count = sample_pairs.agg(
        F.count("*"), F.count_if(predicate)
    ).first()
    return match_count <= _SAMPLE_COPIES + candidate_count / _EVALUATIONS_PER_STORED_ROW


def _most_selective_codes(choices: Mapping[str, str]) -> Column:
    """Return the join keys for a form's most selective non-empty code list, or the wildcard.

    A copy matches at most one of these keys, so the join produces no duplicate pairs.
    """

    def build_case(name: str) -> tuple[Column, Column]:
        codes = F.transform(
            F.array_distinct(choices[name]), lambda value: _code(name, value)
        )
        return F.size(choices[name]) > 0, codes

    return F.coalesce(
        first_match(map(build_case, _CHOICES_BY_SELECTIVITY)), F.array(F.lit(_ANY_CODE))
    )


def _code(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}:"), value.cast("string"))


def _rule_field(rule: Rule, field: str) -> Column:
    return F.col(f"{rule.value}_{field}")
