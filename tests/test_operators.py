"""Test the generic operators against brute-force results on skewed inputs."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.operators import joins, timeline
from shelfspark.operators.components import connected_components
from shelfspark.operators.frequent import find_hot_keys
from shelfspark.operators.joins import attach, broadcast_if_small, join_code_lookup
from shelfspark.operators.medians import exact_median
from shelfspark.operators.membership import (
    KEYS_PER_BLOCK,
    MAX_BROADCAST_BLOCKS,
    BloomKeyFilter,
)
from shelfspark.operators.ordering import (
    get_latest_rows,
    with_row_number,
    with_running_total,
    sort_balanced,
    top_n_per_group,
)
from shelfspark.operators.prefixes import explode_prefixes
from shelfspark.operators.salting import SaltedJoin
from shelfspark.operators.timeline import asof_join_forward, with_next_event
from shelfspark.sinks.workspace import materialize, session_settings
from tests.support import (
    NO_OPTIMIZATIONS_CONF,
    get_executed_plan,
    create_df,
    sort_rows,
    largest_task_share,
    collect_sorted,
)

MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
SMALL_TASKS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
}


@pytest.fixture
def chance():
    return random.Random(1)


def generate_keyed_timestamps(
    rng: random.Random, count: int
) -> list[tuple[int, datetime]]:
    start = datetime(2018, 3, 9)
    return [
        (
            rng.choice([0] * 10 + list(range(12))),
            start + timedelta(hours=rng.randrange(150)),
        )
        for _ in range(count)
    ]


def test_single_hot_key_is_distributed_across_tasks(spark):
    time = F.expr("TIMESTAMP_NTZ '2018-01-01' + make_dt_interval(0, id)").alias("time")
    df = spark.range(8_000, numPartitions=4).select(F.lit("hot").alias("key"), time)
    df = materialize(df)
    events_df = df.toDF("key", "event")
    with session_settings(
        spark, {**MANY_PARTITIONS_CONF, "spark.sql.shuffle.partitions": "16"}
    ):
        assert largest_task_share(sort_balanced(df, "key")) < 0.3
        assert (
            largest_task_share(with_row_number(df, ["key"], ["time"], "number")) < 0.15
        )
        assert largest_task_share(with_next_event(df, "key", "time", [])) < 0.15
        assert (
            largest_task_share(
                asof_join_forward(df, events_df, ["key"], "time", "event")
            )
            < 0.15
        )


def test_single_day_burst_is_distributed_across_tasks(spark):
    time = F.expr(
        "TIMESTAMP_NTZ '2018-01-01' + make_dt_interval(0, 0, 0, id * 5)"
    ).alias("time")
    df = materialize(
        spark.range(16_000, numPartitions=4).select(F.lit("hot").alias("key"), time)
    )
    events_df = df.toDF("key", "event")
    with session_settings(
        spark, {**MANY_PARTITIONS_CONF, "spark.sql.shuffle.partitions": "16"}
    ):
        assert largest_task_share(with_next_event(df, "key", "time", [])) < 0.15
        assert (
            largest_task_share(
                asof_join_forward(df, events_df, ["key"], "time", "event")
            )
            < 0.15
        )


def test_task_size_stays_bounded_as_input_grows(spark, monkeypatch):
    monkeypatch.setattr(timeline, "ROWS_PER_TASK", 500)
    time = F.expr("TIMESTAMP_NTZ '2018-01-01' + make_dt_interval(0, id)").alias("time")
    for rows_per_core in (500, 2_500):
        row_count = rows_per_core * spark.sparkContext.defaultParallelism
        df = spark.range(row_count).select(F.expr("id div 4").alias("key"), time)
        assert (
            largest_task_share(with_next_event(df, "key", "time", [])) * row_count < 750
        )


def test_next_event_for_hot_key_is_found_across_seconds_minutes_and_days(spark, chance):
    midnights = [datetime(1970, 1, 1), datetime(2018, 3, 9), datetime(9999, 12, 31)]
    times = [
        day + timedelta(seconds=chance.randrange(-400, 400)) for day in midnights * 80
    ]
    events = {(time, chance.randrange(3)) for time in [*times, datetime.max] * 2}
    rows = [(0, *event) for event in events]
    log_df = create_df(spark, rows * 50, "key int, time timestamp_ntz, desk int")
    assert find_hot_keys(log_df, "key") == [0]

    expected = [
        (*row, min((e for e in events if e[0] > row[1]), default=None)) for row in rows
    ]
    assert collect_sorted(
        with_next_event(log_df, "key", "time", ["desk"])
    ) == sort_rows(expected)
    left_df = log_df.distinct()
    events_df = log_df.select("key", F.col("time").alias("event"))
    joined_df = asof_join_forward(left_df, events_df, ["key"], "time", "event")
    assert collect_sorted(joined_df) == sort_rows(
        (*row, next_event and next_event[0]) for *row, next_event in expected
    )


def test_skew_join_applies_between_aggregations_on_join_key(spark):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 997).alias("key")
    df = spark.range(40_000, numPartitions=8).select(
        key, F.md5(F.col("id").cast("string"))
    )
    df = df.toDF("key", "payload")
    joined_df = attach(df, df.groupBy("key").count(), "key", "left")
    result_df = joined_df.groupBy("key").agg(
        F.count("*") == F.max("count"), F.max("payload")
    )
    with session_settings(spark, SMALL_TASKS_CONF):
        assert all(row[1] for row in result_df.collect())
        assert "skew=true" in get_executed_plan(result_df)


def test_code_lookup_matches_only_unpadded_decimal_codes(spark):
    codes = [
        ("branch", "3", "Three"),
        ("branch", "04", "Padded"),
        ("media", "5", "Disc"),
    ]
    codes.append(("branch", "6", ""))
    code_lists_df = create_df(spark, codes, "kind string, code string, name string")
    df = create_df(spark, [(3,), (4,), (5,), (6,), (None,)], "branch int")
    joined_df = join_code_lookup(df, code_lists_df, "branch", "branch", label="name")
    assert collect_sorted(joined_df) == [(3, "Three"), (6, None)]


def test_broadcasts_only_tables_known_to_be_small(spark, monkeypatch):
    materialized_df = materialize(spark.range(10))
    left_df = spark.range(10)

    def is_broadcast(right_df: DataFrame) -> bool:
        return "Broadcast" in get_executed_plan(
            left_df.join(broadcast_if_small(right_df), "id")
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert is_broadcast(materialized_df) and not is_broadcast(spark.range(5))
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 10)
        assert not is_broadcast(materialized_df)


def test_running_totals_continue_across_partitions(spark, chance):
    keys = [key for key, _ in generate_keyed_timestamps(chance, 400)]
    rows = [
        (key, position, chance.randrange(-2, 5)) for position, key in enumerate(keys)
    ]
    totals, running_totals = Counter(), []
    for key, _, value in rows:
        totals[key] += value
        running_totals.append(totals[key])
    expected = [
        (*row, running_total, totals[row[0]])
        for row, running_total in zip(rows, running_totals, strict=True)
    ]

    unordered_df = create_df(
        spark, chance.sample(rows, len(rows)), "key int, place int, value int"
    )
    with session_settings(spark, MANY_PARTITIONS_CONF):
        result_df = with_running_total(
            unordered_df, ["key"], ["place"], F.col("value"), "running", "total"
        )
        assert collect_sorted(result_df) == sort_rows(expected)


def test_duplicate_rows_get_consecutive_row_numbers(spark):
    df = spark.range(300, numPartitions=6).select(F.lit("same").alias("text"))
    with session_settings(spark, MANY_PARTITIONS_CONF):
        numbered_rows = collect_sorted(with_row_number(df, [], ["text"], "number"))
    assert numbered_rows == [("same", number, 300) for number in range(1, 301)]


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("key", F.col("id") % 2)
    top_df = top_n_per_group(df, ["key"], [F.desc("id")], 2)
    assert collect_sorted(top_df) == [(96, 0, 2), (97, 1, 2), (98, 0, 1), (99, 1, 1)]
    assert "row_number(), 2, Partial" in get_executed_plan(top_df)


def test_latest_rows_keep_ties_and_drop_null_timestamps(spark):
    rows = [("a", 1, "old"), ("a", 2, "x"), ("a", 2, "y"), ("b", None, "undated")]
    latest_df = get_latest_rows(
        create_df(spark, rows, "key string, time int, note string"), ["key"], "time"
    )
    assert collect_sorted(latest_df, "note") == [("x",), ("y",)]


@pytest.mark.parametrize(("copies", "hot"), [(1, []), (60, [0])])
def test_next_event_is_found_within_and_across_days(spark, chance, copies, hot):
    rows = [
        (*keyed_time, chance.randrange(3))
        for keyed_time in generate_keyed_timestamps(chance, 300)
    ] * copies
    event_counts = Counter(rows)
    expected = []
    for (key, time, desk), count in event_counts.items():
        later_events = (
            event[1:] for event in event_counts if event[0] == key and event[1] > time
        )
        expected.append((key, time, desk, count, min(later_events, default=None)))

    log_df = create_df(spark, rows, "key int, time timestamp_ntz, desk int")
    assert find_hot_keys(log_df, "key") == hot
    assert collect_sorted(
        with_next_event(log_df, "key", "time", ["desk"], n=F.count("*"))
    ) == sort_rows(expected)


@pytest.mark.parametrize("inclusive", [False, True])
def test_asof_join_forward_matches_brute_force(spark, chance, inclusive):
    rows = generate_keyed_timestamps(chance, 150)
    events = generate_keyed_timestamps(chance, 120)

    def find_next_event_time(key, time):
        later_times = (
            t for k, t in events if k == key and (t > time or inclusive and t == time)
        )
        return min(later_times, default=None)

    result_df = asof_join_forward(
        create_df(spark, rows, "key int, asked timestamp_ntz"),
        create_df(spark, events, "key int, happened timestamp_ntz"),
        ["key"],
        "asked",
        "happened",
        inclusive,
    )
    assert collect_sorted(result_df) == sort_rows(
        (*row, find_next_event_time(*row)) for row in rows
    )


def test_explode_prefixes_emits_only_lookup_prefix_lengths(spark):
    df = create_df(spark, [(1, "abcd"), (2, "ab"), (3, None)], "id int, text string")
    lookup_df = create_df(spark, [("x",), ("xyz",), ("",), (None,)], "start string")
    prefixes_df = explode_prefixes(df, "text", lookup_df, "start")
    assert collect_sorted(prefixes_df) == [(1, "a"), (1, "abc"), (2, "a")]


def test_exact_median_of_odd_even_and_tied_groups(spark, chance):
    groups = {
        size: chance.choices(range(-30, 30), k=size) for size in (*range(1, 30), 900)
    }
    histogram = [
        (key, *entry) for key in groups for entry in Counter(groups[key]).items()
    ]
    medians_df = exact_median(
        create_df(spark, histogram, "key int, x int, n long"), ["key"], "x", "n", 7
    )
    assert collect_sorted(medians_df) == [
        (key, statistics.median(values)) for key, values in groups.items()
    ]


def test_connected_components_of_chain_star_and_ring_graphs(spark, chance):
    chain = chance.sample(range(80), 80)
    star = range(100, 300)
    ring = [-1, 2**62, 500]
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((node, star[-1]) for node in star),
        *2 * list(zip(ring, ring[1:] + ring[:1], strict=True)),
        (999, 999),
    ]
    components = defaultdict(list)
    for node, label in collect_sorted(
        connected_components(create_df(spark, edges, "node long, other long"))
    ):
        components[label].append(node)
    assert sorted(components.values()) == sorted(map(sorted, (chain, star, ring)))


@pytest.mark.parametrize("keys", [0, 1, 1000, 300_000])
@pytest.mark.parametrize(
    "limit", [MAX_BROADCAST_BLOCKS, 0], ids=["broadcast", "partitioned"]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, keys, limit
):
    duplicate_keys_df = spark.range(3 * keys).select((F.col("id") % keys).alias("id"))
    bloom_filter = BloomKeyFilter(duplicate_keys_df, "id", max_broadcast_blocks=limit)
    assert bloom_filter.blocks == pytest.approx(keys / KEYS_PER_BLOCK, rel=0.2, abs=1)

    with session_settings(spark, NO_OPTIMIZATIONS_CONF):
        flagged_df = bloom_filter.mark(spark.range(keys + 50_000), "passes", "id")
        match_counts = dict(
            flagged_df.where("passes").groupBy(F.col("id") < keys).count().collect()
        )
        assert (
            ("Broadcast" in get_executed_plan(flagged_df))
            != bloom_filter.is_partitioned
            == (limit == 0)
        )
    assert (
        match_counts.get(True, 0) == keys and match_counts.get(False, 0) < 0.03 * 50_000
    )


def test_partitioned_bloom_filter_distributes_hot_key(spark):
    df = spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    bloom_filter = BloomKeyFilter(spark.range(60_000), "id", max_broadcast_blocks=10)
    with session_settings(spark, NO_OPTIMIZATIONS_CONF):
        filtered_df = bloom_filter.keep(df, "key")
        assert filtered_df.count() == 60_000 and largest_task_share(filtered_df) < 0.15


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_hot_keys_and_matches_unsalted_join(spark, how):
    cold_key = "string(nullif(id % 500, 2))"
    key = f"CASE id % 3 WHEN 0 THEN 'listed' WHEN 1 THEN 'unlisted' ELSE {cold_key} END"
    df = spark.range(30_000, numPartitions=4).selectExpr(
        f"{key} AS key", "id DIV 6 AS pair"
    )
    lookup_rows = [("listed", "first"), ("listed", "second"), (None, "none")]
    lookup_rows += [(str(number), "cold") for number in range(0, 500, 2)]
    lookup_df = create_df(spark, lookup_rows, "key string, note string")
    with session_settings(spark, NO_OPTIMIZATIONS_CONF):
        salted_join = SaltedJoin.between(df, lookup_df, "key")
        salted_df = salted_join.attach(df, lookup_df, how)
        unsalted_df = df.join(lookup_df, "key", how)
        assert salted_join.parts.keys() == {"listed", "unlisted"}
        assert collect_sorted(salted_df) == collect_sorted(unsalted_df)
        assert (
            largest_task_share(salted_df) < 0.2
            and largest_task_share(unsalted_df) > 0.4
        )


def test_salted_join_skips_sampling_when_lookup_is_broadcast(spark):
    unreadable_df = spark.range(1).select(
        F.raise_error("sampled").cast("long").alias("id")
    )
    assert (
        SaltedJoin.between(unreadable_df, materialize(spark.range(10)), "id").parts
        == {}
    )
