"""Properties of the physical plans that decide whether they hold up on a large cluster."""

import random
import re

import pytest
from pyspark.sql import functions as F

from swapmill import schemas
from swapmill.operators import swaps
from swapmill.operators.enrich import with_labels
from swapmill.operators.ordered import Ordering
from swapmill.plans.refresh import insert_new_facts
from swapmill.plans.setup import register_existing_tables
from swapmill.queries import liquidity, prices, quality, reports, trading
from swapmill.queries.common import FEED_SCOPE, LOOKUP_TABLES, RUN_TIME, build_all_facts
from swapmill.queries.sql import equivalent_sql
from swapmill.sources.feed import valid_swaps
from swapmill.sources.tables import Dataset
from swapmill.store import Table
from swapmill.streaming.swaps import refresh_facts
from tests.compare import assert_matches_sql
from tests.rows import address_of, make_event, liquidity_params, swap, write_dataset


@pytest.fixture
def plan_of(capsys, set_conf):
    set_conf("spark.sql.maxMetadataStringLength", 1000)

    def explain(rows):
        capsys.readouterr()
        rows.explain()
        return capsys.readouterr().out

    return explain


@pytest.fixture
def data(spark, sample_dir):
    return Dataset(spark, sample_dir)


def test_pool_and_time_filters_reach_the_scan(spark, sample_dir, plan_of):
    plan = plan_of(reports.daily_volume_rows(spark, sample_dir))
    (scan,) = [line for line in plan.splitlines() if "raw_swaps.parquet" in line]
    pushed, columns = scan.split("PushedFilters")[1].split("ReadSchema")
    assert "In(pool_address" in pushed and "GreaterThanOrEqual(block_time" in pushed
    assert "tx_hash" not in columns and "sender" not in columns


def test_too_many_target_pools_are_joined_instead(data, monkeypatch, plan_of):
    listed = swaps.filter_target_pools(data.raw_swaps, data.pools)
    monkeypatch.setattr(swaps, "MAX_LISTED_POOLS", 2)
    joined = swaps.filter_target_pools(data.raw_swaps, data.pools)
    assert "LeftSemi" in plan_of(joined) and joined.count() == listed.count()


def test_facts_force_no_broadcast_and_shuffle_the_swaps_once_by_hash(
    data, set_conf, plan_of
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = plan_of(build_all_facts(data))
    assert "Broadcast" not in plan
    # One for the swaps, which serves both the hop numbers and the gas join, and one for the gas.
    assert len(re.findall(r"Exchange hashpartitioning\(tx_hash", plan)) == 2


def test_a_router_with_a_third_of_all_swaps_is_split_in_the_label_join(
    spark, set_conf, plan_of
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k")
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    set_conf("spark.sql.shuffle.partitions", 32)
    numbers = spark.range(30_000, numPartitions=8)
    rows = numbers.selectExpr(
        "IF(id % 3 = 0, 0, id) AS trader", "sha2(string(id), 256) AS payload"
    )
    labels = numbers.selectExpr(
        "id AS address", "true AS is_contract", "string(id) AS flow_source"
    )
    joined = with_labels(rows, labels).agg(F.max("payload"), F.count_if("is_contract"))
    assert joined.collect()[0][1] == 30_000
    assert "skew=true" in plan_of(joined)


def get_shuffle_row_counts(plan) -> list[int]:
    """How many rows went through each shuffle of a plan that has run."""
    name = plan.nodeName()
    if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
        return get_shuffle_row_counts(
            plan.executedPlan() if name == "AdaptiveSparkPlan" else plan.plan()
        )
    own = (
        [plan.metrics().apply("shuffleRecordsWritten").value()]
        if name == "Exchange"
        else []
    )
    return sum(
        (
            get_shuffle_row_counts(plan.children().apply(n))
            for n in range(plan.children().size())
        ),
        own,
    )


@pytest.mark.parametrize("streamed", [False, True])
def test_a_few_new_swaps_shuffle_no_history_gas_or_labels(
    store, data, set_conf, monkeypatch, streamed
):
    def refresh():
        if streamed:
            refresh_facts(store, store.raw_swaps, data.pools)
        else:
            insert_new_facts(store, data.pools, RUN_TIME)

    register_existing_tables(
        store, data, schemas.RAW_SWAPS, *(set(LOOKUP_TABLES) - {schemas.TOKEN_PRICES})
    )
    refresh()
    late_legs = (
        swaps.filter_target_pools(data.raw_swaps, data.pools)
        .orderBy("tx_hash")
        .limit(5)
    )
    store.raw_swaps.append(
        late_legs.withColumn("log_index", F.col("log_index") + 100_000)
    )

    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    written = []
    monkeypatch.setattr(Table, "append", lambda table, rows: written.append(rows) or 0)
    refresh()
    (facts,) = written
    assert len(facts.collect()) == 5
    assert (
        max(get_shuffle_row_counts(facts._jdf.queryExecution().executedPlan()))
        < 30
        < data.labels.count()
    )


@pytest.mark.parametrize(
    "query", [trading.sandwiched_swaps, liquidity.just_in_time_liquidity]
)
def test_a_block_with_a_third_of_all_rows_is_spread_over_tasks(
    spark, tmp_path, set_conf, monkeypatch, query
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    draw = random.Random(5)
    by_range = Ordering.by_range
    spread = []

    def place(number: int) -> dict:
        block = 2_000_000 + (number % 50 if number % 3 else 0)
        return {"block_number": block, "log_index": draw.randrange(6)}

    def watched(*arguments):
        placed, ordering = by_range(*arguments)
        spread.append(
            placed.where("block_number = 2000000").select("_range").distinct().count()
        )
        return placed, ordering

    trades = [
        swap(n, amount0=(side := draw.choice([1, -1])), amount1=-side, **place(n))
        for n in range(900)
    ]
    changes = [
        liquidity_params(str(n % 47), 0, 60, draw.choice([5, -5])) for n in range(900)
    ]
    folder = write_dataset(
        tmp_path,
        raw_swaps=[
            trade | {"origin": address_of(draw.randrange(100))} for trade in trades
        ],
        pool_events=[
            make_event("ModifyLiquidity", n, change, **place(n))
            for n, change in enumerate(changes)
        ],
    )
    monkeypatch.setattr(Ordering, "by_range", watched)
    result = query(spark, folder)
    assert_matches_sql(result, equivalent_sql(query.__name__), folder)
    assert min(spread) >= 3 and not result.where("block_number = 2000000").isEmpty()


@pytest.mark.parametrize(
    "query", [trading.round_trip_swaps, trading.signer_realized_gains]
)
def test_a_burst_by_one_signer_is_spread_over_tasks(
    spark, tmp_path, set_conf, monkeypatch, query
):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    draw = random.Random(6)
    by_range = Ordering.by_range
    sizes = []
    burst = {"origin": address_of(0), "block_time": swap(0)["block_time"]}

    def trade(number: int) -> dict:
        side = draw.choice([1, -1])
        usual = swap(number, amount0=100 * side, amount1=-side * draw.randint(1, 99))
        return usual | (
            {"origin": address_of(1 + number % 40)} if number % 3 else burst
        )

    def watched(*arguments):
        placed, ordering = by_range(*arguments)
        sizes.extend(
            row["count"]
            for row in placed.groupBy("origin", ordering.slice_by).count().collect()
        )
        return placed, ordering

    folder = write_dataset(tmp_path, raw_swaps=[trade(number) for number in range(900)])
    monkeypatch.setattr(Ordering, "by_range", watched)
    result = query(spark, folder)
    assert_matches_sql(result, equivalent_sql(query.__name__), folder)
    assert max(sizes) < 150 and not result.isEmpty()


def test_event_parameters_are_parsed_once(data, plan_of):
    plan = plan_of(valid_swaps(FEED_SCOPE.select(data.pool_events)))
    assert (plan.count("from_json"), plan.count("RLIKE")) == (1, 3)
    assert "EqualTo(event_name,Swap)" in plan


def test_top_rows_per_pool_are_cut_before_the_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"WindowGroupLimit .* Partial", plan_of(reports.recent_swaps(spark, sample_dir))
    )


@pytest.mark.parametrize(
    "query",
    [
        prices.carry_forward_prices,
        prices.hooked_static_rate_gap,
        prices.swap_markouts,
        quality.audit_references,
        reports.rolling_pool_volume,
        reports.top_unlabelled_senders,
        trading.sandwiched_swaps,
        trading.signer_realized_gains,
    ],
)
def test_range_and_total_lookups_use_neither_cross_joins_nor_python(
    spark, sample_dir, plan_of, query
):
    assert not re.search(
        "Cartesian|NestedLoop|Python", plan_of(query(spark, sample_dir))
    )
