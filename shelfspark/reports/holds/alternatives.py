"""Recommend available titles to patrons who are waiting for a reserved one.

Pair generation is quadratic in the number of titles per patron, so skew is handled in three ways:

- The few patrons with the most titles ("heavy cards") are excluded from the self-join. Each title
  records them in a bitmask, and only the top few candidates per bitmask are needed.
- A pair needs two shared readers, so a reserved title's busiest reader can be skipped during
  candidate generation. If that reader has borrowed far more than the others combined, they are
  only looked up for the pairs that the others generate.
- All other patrons are self-joined in tiles of bounded size, which are distributed across tasks.

Pairs are shuffled once for counting, then pruned to those that can reach the minimum reader count.
"""

from math import ceil, isqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.functions.amounts import coalesce_zero
from shelfspark.functions.conditions import first_match, all_not_null
from shelfspark.functions.text import all_non_empty
from shelfspark.operators.frequent import get_shuffle_partitions
from shelfspark.operators.joins import attach
from shelfspark.operators.ordering import top_n_per_group
from shelfspark.operators.salting import PARTS_PER_PARTITION
from shelfspark.reports.circulation.events import CHECKOUT, is_transaction_type
from shelfspark.reports.holds import supply
from shelfspark.reports.holds.rules import HoldRules
from shelfspark.reports.notices.rules import NoticeRules
from shelfspark.sinks.workspace import materialize
from shelfspark.sources.extract import Extract

MIN_SHARED_READERS = 2
HEAVY_CARD_COUNT = 8
PAIRS_PER_TILE = 2**20
PAIRS_PER_PARTITION = 200_000

_TIE_BREAK_COLUMNS = ("other_readers", "other_bid")
_PAIR_KEY = ("bid", "busiest", "slices", "other_bid")


def recommend_alternatives(
    tables: Extract, places: int, rules: HoldRules, patron_rules: NoticeRules
) -> DataFrame:
    """Return the available titles most often co-borrowed with each reserved title."""
    return top_co_borrowed_titles(
        materialize(_distinct_patron_titles(tables, rules, patron_rules)), places
    )


def top_co_borrowed_titles(
    patron_titles: DataFrame,
    places: int,
    heavy_card_count: int = HEAVY_CARD_COUNT,
    pairs_per_tile: int = PAIRS_PER_TILE,
) -> DataFrame:
    """Return the exact top ``places`` co-borrowed titles for each reserved title.

    ``patron_titles`` must contain distinct rows of ``patronid``, ``bid`` and ``reserved``.
    """
    is_reserved = F.col("reserved")
    available_count = F.count_if(~is_reserved)
    patron_stats = patron_titles.groupBy("patronid").agg(
        available_count.alias("load"),
        (available_count * F.count_if(is_reserved)).alias("pairs"),
    )
    patron_stats = materialize(patron_stats)
    heavy_cards = patron_stats.orderBy(F.desc("load"), F.desc("patronid")).take(
        heavy_card_count
    )
    bit_cases = (
        (F.col("patronid") == row.patronid, 1 << i) for i, row in enumerate(heavy_cards)
    )
    heavy_bit = first_match(bit_cases, 0)
    (total_pairs,) = (
        patron_stats.where(heavy_bit == 0).agg(coalesce_zero(F.sum("pairs"))).first()
    )
    num_tiles = F.ceil(F.col("pairs") / pairs_per_tile).alias("tiles")
    patron_stats = patron_stats.select("patronid", "load", num_tiles)
    load_threshold = isqrt(pairs_per_tile)
    num_partitions = max(
        ceil(total_pairs / PAIRS_PER_PARTITION),
        get_shuffle_partitions(patron_titles.sparkSession),
    )
    pairs_per_slice = max(1, total_pairs // (PARTS_PER_PARTITION * num_partitions))

    patron_titles = patron_titles.where(all_not_null("patronid"))
    reserved_loans = attach(
        patron_titles.where(is_reserved).drop("reserved"), patron_stats, "patronid"
    )
    reserved_loans = materialize(reserved_loans.withColumn("bit", heavy_bit))
    reserved_titles = materialize(
        _plan_reserved_titles(reserved_loans, load_threshold, pairs_per_slice)
    )
    seed_loans = attach(
        reserved_loans.where("bit = 0 AND tiles > 0"), reserved_titles, "bid"
    )
    seed_loans = seed_loans.where("patronid IS DISTINCT FROM busiest")

    available_loans = patron_titles.where(~is_reserved).select(
        "patronid", F.col("bid").alias("other_bid")
    )
    available_titles = available_loans.groupBy("other_bid").agg(
        F.bit_or(heavy_bit).alias("other_bits"), F.count("*").alias("other_readers")
    )
    available_titles = materialize(
        available_titles.where(F.col("other_readers") >= MIN_SHARED_READERS)
    )
    # Join only the outliers. Materializing them gives Spark the sizes to choose broadcast or shuffle.
    high_load_patrons = materialize(
        patron_stats.where((F.col("load") > load_threshold) | (F.col("tiles") > 1))
    )
    title_bitmasks = materialize(
        available_titles.where("other_bits != 0").drop("other_readers")
    )
    light_loans = attach(
        available_loans.where(heavy_bit == 0), high_load_patrons, "patronid", "left"
    )
    candidate_loans = attach(light_loans, title_bitmasks, "other_bid", "left").fillna(
        {"tiles": 1, "other_bits": 0}
    )

    num_tasks = ceil(total_pairs / (PARTS_PER_PARTITION * pairs_per_tile))
    tiled_pairs = _generate_tiled_pairs(
        seed_loans, candidate_loans.where("tiles > 0"), num_tasks
    )
    pair_counts = _count_shared_readers(
        tiled_pairs.union(
            _top_heavy_card_candidates(reserved_titles, available_titles, places)
        ),
        num_partitions,
    )
    candidate_pairs = pair_counts.where(
        F.expr("readers + int(busiest IS NOT NULL)") >= MIN_SHARED_READERS
    )

    busiest_lookup = light_loans.where("tiles > 0").withColumnRenamed(
        "patronid", "busiest"
    )
    candidate_pairs = candidate_pairs.join(
        busiest_lookup, ["busiest", "other_bid"], "left"
    )
    shared_readers = F.expr("readers + int(tiles IS NOT NULL)")
    eligible_pairs = candidate_pairs.withColumn("shared_readers", shared_readers).where(
        shared_readers >= MIN_SHARED_READERS
    )
    eligible_pairs = attach(eligible_pairs, available_titles, "other_bid")
    top_pairs = top_n_per_group(
        eligible_pairs, ["bid"], [F.desc("shared_readers"), *_TIE_BREAK_COLUMNS], places
    )
    return top_pairs.select(
        "bid", "place", "other_bid", "shared_readers", "other_readers"
    )


def _plan_reserved_titles(
    reserved_loans: DataFrame, load_threshold: int, pairs_per_slice: int
) -> DataFrame:
    """Return reserved titles with enough readers, and each one's salt bucket count (``slices``).

    ``busiest`` is the reader deferred to a lookup join, if any. The lookup reshuffles all of the
    title's pairs, so it is only worthwhile when that reader's load exceeds the combined load of
    the others by more than ``load_threshold``.
    """
    title_stats = reserved_loans.groupBy("bid").agg(
        F.bit_or("bit").alias("bits"),
        F.count("*").alias("readers"),
        F.sum(F.when(F.col("bit") == 0, F.col("load"))).alias("pairs"),
        F.max(F.struct("load", "patronid")).alias("most"),
    )
    remaining_load = F.col("pairs") - F.col("most.load")
    should_defer = (F.col("bits") == 0) & (
        F.col("most.load") > remaining_load + load_threshold
    )
    return title_stats.where(F.col("readers") >= MIN_SHARED_READERS).select(
        "bid",
        "bits",
        F.when(should_defer, F.col("most.patronid")).alias("busiest"),
        F.greatest(F.ceil(F.col("pairs") / pairs_per_slice), F.lit(1)).alias("slices"),
    )


def _generate_tiled_pairs(
    seed_loans: DataFrame, candidate_loans: DataFrame, num_tasks: int
) -> DataFrame:
    """Generate one row per patron and title pair, using a join salted by tile.

    ``num_tasks`` is explicit because Spark would size the join by its input, not its output.
    """
    spark = seed_loans.sparkSession
    # With fewer tasks than shuffle partitions, Spark may shuffle both sides again for the join.
    num_tasks = max(
        num_tasks, spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
    )
    salted = seed_loans.withColumn("tile", F.pmod(F.xxhash64("bid"), "tiles"))
    replicated = candidate_loans.withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    salted, replicated = (
        df.repartition(num_tasks, "patronid", "tile") for df in (salted, replicated)
    )
    pairs = salted.join(replicated.hint("merge"), ["patronid", "tile"])
    heavy_readers = F.expr("bit_count(bits & other_bits)").alias("heavy")
    return pairs.select(*_PAIR_KEY, heavy_readers, F.lit(1).alias("light"))


def _count_shared_readers(pairs: DataFrame, num_partitions: int) -> DataFrame:
    """Count each pair's heavy and light ``readers``, excluding the deferred ``busiest`` reader.

    Partitioning by title colocates its pairs, so they compress well. Popular titles are salted
    with a hash of ``other_bid`` to distribute their pairs across tasks.
    """
    return (
        pairs.withColumn("slice", F.pmod(F.xxhash64("other_bid"), "slices"))
        .repartition(num_partitions, "bid", "slice")
        .groupBy("bid", "slice", "busiest", "other_bid")
        .agg((F.max("heavy") + F.sum("light")).alias("readers"))
    )


def _top_heavy_card_candidates(
    reserved_titles: DataFrame, available_titles: DataFrame, places: int
) -> DataFrame:
    """Return each reserved title's top ``places`` candidates, counting only heavy cards.

    Any other candidate that shares only heavy cards with the title ranks below all of these. The
    search runs over bitmasks, so the size of the search space does not depend on the data.
    """
    submasks = F.filter(
        F.sequence(F.lit(0), "bits"),
        lambda mask: mask.bitwiseAND(F.col("bits")) == mask,
    )
    reserved_submasks = (
        reserved_titles.select("bits")
        .distinct()
        .withColumn("common", F.explode(submasks))
    )
    available_titles = available_titles.withColumnRenamed("other_bits", "bits")
    top_per_mask = top_n_per_group(
        available_titles, ["bits"], _TIE_BREAK_COLUMNS, places
    ).withColumn("common", F.explode(submasks))
    shared_readers = F.max(F.bit_count("common")).alias("shared")
    scored = (
        top_n_per_group(
            top_per_mask.drop("bits"), ["common"], _TIE_BREAK_COLUMNS, places
        )
        .where(F.bit_count("common") >= MIN_SHARED_READERS)
        .join(reserved_submasks, "common")
        .groupBy("bits", *_TIE_BREAK_COLUMNS)
        .agg(shared_readers)
    )
    top_candidates = top_n_per_group(
        scored, ["bits"], [F.desc("shared"), *_TIE_BREAK_COLUMNS], places
    )
    return reserved_titles.join(F.broadcast(top_candidates), "bits").select(
        *_PAIR_KEY, "shared", F.lit(0)
    )


def _distinct_patron_titles(
    tables: Extract, rules: HoldRules, patron_rules: NoticeRules
) -> DataFrame:
    """Return distinct ``patronid`` and ``bid`` pairs for loans of ``reserved`` or on-shelf titles."""
    hold_counts = supply.holds_per_title(tables.holds, rules)
    shelf_counts = tables.copies.where(supply.is_on_shelf(rules)).groupBy("bid").count()
    titles = (
        tables.titles.join(hold_counts, "bid", "left")
        .join(shelf_counts, "bid", "left")
        .where(all_not_null("holds") | all_not_null("count"))
        .select("bid", all_not_null("holds").alias("reserved"))
    )
    copies = attach(tables.copies.select("item", "bid"), titles, "bid")
    eligible_patrons = tables.patrons.where(
        ~F.col("bty").isin(*patron_rules.exempt_borrower_types)
    )
    loans = tables.txlog.where(
        is_transaction_type(CHECKOUT) & all_non_empty("item", "patronid")
    )
    loans = attach(
        loans.select("item", "patronid"), eligible_patrons, "patronid", "left_semi"
    )
    return attach(loans, copies, "item").drop("item").distinct()
