"""Copies that have been in transit for too long."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.amounts import sum_amounts
from shelfspark.functions.conditions import first_match
from shelfspark.functions.dates import within
from shelfspark.functions.text import all_non_empty, null_if_empty
from shelfspark.operators.joins import join_code_lookup
from shelfspark.operators.ordering import get_latest_rows
from shelfspark.operators.salting import SaltedJoin
from shelfspark.reports.circulation.events import SCAN_TYPES
from shelfspark.reports.holds import supply
from shelfspark.reports.holds.rules import HoldRules
from shelfspark.reports.transit.rules import TransitRules
from shelfspark.sinks.workspace import materialize
from shelfspark.sources.extract import Extract

LIST_COLUMNS = (
    "route",
    "item",
    "title",
    "cn",
    "locname",
    "transit_date",
    "transit_from",
    "transit_to",
    "owning",
    "patronid",
)


def is_stuck(as_of: datetime, rules: TransitRules) -> Column:
    """True for a copy that has had a transit status for longer than the limit."""
    travelling = F.col("status").isin(*rules.homebound_statuses, rules.for_hold_status)
    return travelling & within("statusdate", end=_transit_cutoff(as_of, rules))


def find_stuck_cases(
    tables: Extract, as_of: datetime, rules: TransitRules
) -> DataFrame:
    """One row per stuck copy, desk that last scanned it, destination and waiting patron.

    Copies without a scan older than the limit drop out, as do those whose title, location,
    destination or owner is unknown.
    """
    copies = (
        tables.copies.where(is_stuck(as_of, rules) & all_non_empty("item"))
        .withColumn("for_hold", F.col("status") == rules.for_hold_status)
        .select(
            "item",
            "for_hold",
            "bid",
            "cn",
            "price",
            "location",
            "branch",
            "owningbranch",
        )
    )
    titles = tables.titles.select("bid", "title")
    # Once written, the stuck copies have a known size: if they are few, the log is not shuffled.
    stuck = materialize(
        SaltedJoin.between(copies, titles, "bid").attach(copies, titles)
    )
    pickups = _pickups(tables.holds, rules)
    by_pickups = SaltedJoin.between(pickups, stuck, "item")
    cases = by_pickups.attach(
        _with_destinations(stuck, pickups, by_pickups),
        _last_scans(stuck, tables.txlog, _transit_cutoff(as_of, rules)),
    )
    cases = join_code_lookup(
        cases, tables.code_lists, "location", "location", locname="name"
    )
    cases = join_code_lookup(
        cases, tables.code_lists, "branch", "destination", transit_to="abbrev"
    )
    cases = join_code_lookup(
        cases, tables.code_lists, "branch", "owningbranch", owning="abbrev"
    )
    origin = first_match(
        ((F.col("desk") == desk, branch) for desk, branch in rules.desk_branches),
        rules.default_branch,
    )
    return cases.withColumns(
        {
            "transit_from": origin,
            "title": null_if_empty("title"),
            "cn": null_if_empty("cn"),
        }
    )


def build_search_lists(cases: DataFrame, rules: TransitRules) -> DataFrame:
    """List each case once for every ``route`` among its origin, destination and owner."""

    def route(branch: Column) -> Column:
        return F.when(
            branch.isin(*rules.unstaffed_branches), rules.shared_route
        ).otherwise(branch)

    involved = F.array(
        *(route(F.col(name)) for name in ("transit_from", "transit_to", "owning"))
    )
    routes = F.array_distinct(F.array_compact(involved))
    return cases.withColumn("route", F.explode(routes)).select(*LIST_COLUMNS)


def backlog_by_lane(cases: DataFrame) -> DataFrame:
    """Per origin and destination: stuck copies, waiting patrons, value and the oldest scan."""
    lane = ["transit_from", "transit_to"]
    # Each case yields its copy and its patron as separate members of the lane, so that one
    # aggregation removes the repeats of both.
    members = (
        cases.unpivot(
            [*lane, "price", "transit_date"], ["item", "patronid"], "role", "member"
        )
        .where(F.col("member").isNotNull())
        .groupBy(*lane, "role", "member")
        .agg(F.max("price").alias("price"), F.min("transit_date").alias("transit_date"))
    )
    is_copy = F.col("role") == "item"
    return members.groupBy(*lane).agg(
        F.count_if(is_copy).alias("items"),
        F.count_if(~is_copy).alias("patrons"),
        sum_amounts(F.when(is_copy, F.col("price"))).alias("total_price"),
        F.min("transit_date").alias("oldest"),
    )


def find_overstated_supply(
    copies: DataFrame,
    holds: DataFrame,
    as_of: datetime,
    rules: TransitRules,
    hold_rules: HoldRules,
) -> DataFrame:
    """Reserved titles with stuck copies, and their hold ratio with and without those copies."""
    stuck = is_stuck(as_of, rules)
    stock = (
        copies.where(supply.is_holdable(hold_rules))
        .groupBy("bid")
        .agg(
            F.count("*").alias("items"),
            F.count_if(stuck).alias("stuck"),
            F.min(F.when(stuck, F.col("statusdate"))).alias("stuck_since"),
        )
        .where(F.col("stuck") > 0)
    )
    return (
        supply.holds_per_title(holds, hold_rules)
        .join(stock, "bid")
        .withColumn("listed_ratio", supply.holds_per_copy("items"))
        .withColumn(
            "real_ratio", supply.holds_per_copy(F.col("items") - F.col("stuck"))
        )
    )


def _transit_cutoff(as_of: datetime, rules: TransitRules) -> datetime:
    return as_of - timedelta(days=rules.max_days)


def _pickups(holds: DataFrame, rules: TransitRules) -> DataFrame:
    """The hold records of copies on their way, whose ``renew`` is the ``pickup`` branch."""
    travelling = holds.where(
        (F.col("transcode") == rules.for_hold_status) & (F.col("renew") > 0)
    )
    patron = null_if_empty("patronid").alias("patronid")
    return travelling.select("item", F.col("renew").alias("pickup"), patron)


def _with_destinations(
    stuck: DataFrame, pickups: DataFrame, by_pickups: SaltedJoin
) -> DataFrame:
    """A copy travels home, or to the pickup branch of each hold record on it."""
    homebound = stuck.where(~F.col("for_hold"))
    return (
        by_pickups.attach(pickups.distinct(), stuck.where("for_hold"))
        .unionByName(homebound, allowMissingColumns=True)
        .withColumn("destination", F.coalesce("pickup", "branch"))
    )


def _last_scans(stuck: DataFrame, txlog: DataFrame, cutoff: datetime) -> DataFrame:
    """Each stuck copy's last scan before the cutoff, once per ``desk`` if scans tie."""
    scans = txlog.where(
        F.col("transactiontype").isin(*SCAN_TYPES)
        & within("systemtimestamp", end=cutoff)
    ).withColumn("desk", null_if_empty("envbranch_code"))
    last_per_desk = (
        SaltedJoin.between(scans, stuck, "item")
        .attach(
            scans.select("item", "desk", "systemtimestamp"),
            stuck.select("item", "for_hold"),
        )
        .where(~F.col("for_hold") | F.col("desk").isNotNull())
        .groupBy("item", "desk")
        .agg(F.max("systemtimestamp").alias("transit_date"))
    )
    return get_latest_rows(last_per_desk, ["item"], "transit_date")
