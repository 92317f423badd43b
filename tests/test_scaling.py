"""Tests for query plan properties that only matter at scale."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from showtally import Sources
from showtally.analytics.hosts.leaderboards import top_fans
from showtally.analytics.quality.orphan_games import find_orphan_games
from showtally.functions.times import SECOND, timestamp_lit, interval_lit
from showtally.graphs.similarity import find_similar_hosts
from showtally.jobs.extract import extract_tables
from showtally.operators.frames import union_by_name
from showtally.operators.running import with_running_aggregates
from showtally.operators.salting import (
    HOT_KEY_ROWS_OPTION,
    SaltedFrame,
    reshuffle_for_skew_join,
)
from showtally.plans.daily import build_daily_report
from showtally.plans.snapshots import metric_snapshots
from showtally.sources.schemas import GAMES, GIFTS, PAYMENTS, RUNS, SHOWS
from showtally.workspace import materialize, get_checkpoint_dir
from tests.comparison import assert_rows_equal
from tests.tables import at
from tests.worked_example import DAY, DAY_ID, TABLES


@pytest.fixture
def like_a_cluster(set_option):
    """Configure Spark to treat a few kilobytes of data as a large dataset."""
    set_option("spark.sql.shuffle.partitions", 16)
    set_option("spark.sql.autoBroadcastJoinThreshold", -1)
    set_option("spark.sql.adaptive.coalescePartitions.enabled", False)
    set_option("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    set_option("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    set_option(HOT_KEY_ROWS_OPTION, 200)


@pytest.fixture
def one_key(spark):
    timestamp = timestamp_lit(DAY) + F.col("id") * interval_lit(SECOND)
    df = spark.range(20_000, numPartitions=8)
    return df.withColumns({"k": F.expr("id DIV 20000"), "t": timestamp})


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_largest_task_share(df) -> float:
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_daily_report_pushes_down_filters_and_parses_lines_once(sources_of, set_option):
    set_option("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(build_daily_report(sources_of(**TABLES), [DAY]))
    pushed_filters = " ".join(re.findall(r"PushedFilters: .*?ReadSchema", plan))
    for column in ("start_time", "game_start", "send_time", "complete_time"):
        assert f"GreaterThanOrEqual({column},2024-03-02T00:00)" in pushed_filters
    assert f"GreaterThanOrEqual(created,{DAY_ID})" in pushed_filters
    assert "StringContains(line,POST /v1/passport/)" in pushed_filters
    assert "StringContains(line,[02/Mar/2024:)" in pushed_filters
    assert plan.count("regexp_extract_all(") == plan.count("split(line") == 1
    assert not re.search("Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "report", [lambda sources: build_daily_report(sources, [DAY]), metric_snapshots]
)
def test_date_bounded_extract_scans_use_partition_pruning(
    sources_of, set_option, tmp_path, report
):
    set_option("spark.sql.maxMetadataStringLength", 1000)
    sources = sources_of(**TABLES | {"report_runs": TABLES["report_runs"][1:2]})
    extract_tables(sources, str(tmp_path))
    extracted_sources = Sources.extract(sources.spark, str(tmp_path)).with_log(
        sources.log_lines
    )
    plan = get_physical_plan(
        report(extracted_sources.with_tables({RUNS: sources.runs}))
    )
    # Some scans are bounded on one side only: earlier shows determine which hosts are new, and a
    # show's game may start on any later day.
    expected = {SHOWS: {"<>", "<"}, GAMES: {"<>", ">"}, GIFTS: {"<>"}, PAYMENTS: {"<>"}}
    for table, bounds in expected.items():
        scans = re.findall(
            rf"FileScan.*/{table.name}/.*PartitionFilters: \[([^]]*)", plan
        )
        assert {
            "".join(sorted(re.findall(f"([<>])= {DAY}", scan))) for scan in scans
        } == bounds


def test_date_filter_on_timezone_aware_column_is_pushed_down(
    spark, tmp_path, set_option
):
    set_option("spark.sql.maxMetadataStringLength", 1000)
    micros = F.explode(F.lit([-1, 0, 86_400_000_000 - 1, 86_400_000_000])).alias(
        "micros"
    )
    start_time = F.timestamp_micros(F.col("micros") + DAY_ID * 10**6).alias(
        "start_time"
    )
    spark.range(1).select(micros).select(start_time).write.parquet(
        f"{tmp_path}/{SHOWS.name}.parquet"
    )
    shows_df = Sources.parquet(spark, str(tmp_path), as_stored=True).read(
        SHOWS, DAY, DAY
    )
    assert re.search(
        r"GreaterThanOrEqual\(start_time.*LessThan\(start_time",
        get_physical_plan(shows_df),
    )
    assert_rows_equal(shows_df, [(at("03-02"),), (at("03-02 23:59:59.999999"),)])


def test_top_k_limit_is_applied_before_shuffle(sources_of):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_physical_plan(top_fans(sources_of(**TABLES).gifts)),
    )


def test_running_total_spreads_hot_key_across_partitions(like_a_cluster, one_key):
    assert (
        get_largest_task_share(
            with_running_aggregates(one_key, ["k"], "t", {"id": F.sum})
        )
        < 0.2
    )


def test_salted_join_spreads_hot_key_across_partitions(like_a_cluster, one_key):
    assert (
        get_largest_task_share(
            SaltedFrame(one_key, "k").join(one_key.groupBy("k").count())
        )
        < 0.2
    )


def test_join_to_reshuffled_aggregate_splits_skewed_partition(like_a_cluster, one_key):
    joined_df = one_key.join(reshuffle_for_skew_join(one_key.groupBy("k").count()), "k")
    assert get_largest_task_share(joined_df) < 0.2


def test_duplicate_games_are_spread_across_partitions(like_a_cluster, sources_of):
    sources = sources_of(game_bonus_stats=TABLES["game_bonus_stats"][:1] * 50_001)
    orphans_df = find_orphan_games(sources.games, sources.shows)
    assert orphans_df.count() == 50_001
    assert get_largest_task_share(orphans_df) < 0.2


def test_high_degree_sender_generates_few_host_pairs(spark):
    hosts_df = spark.range(100_000)
    edges_df = union_by_name(
        hosts_df.selectExpr("'everywhere' AS uuid", "id AS compere_id"),
        hosts_df.selectExpr("concat('wide', id % 10) AS uuid", "id AS compere_id"),
        hosts_df.selectExpr("string(id DIV 2) AS uuid", "id AS compere_id"),
    )
    # Pairing all hosts would produce ten billion rows.
    similar_hosts = (
        find_similar_hosts(edges_df).where("compere_id = 0").orderBy("place").collect()
    )
    assert [row.other_id for row in similar_hosts] == [1, 10, 20, 30, 40]


def test_materialize_truncates_lineage_with_reliable_checkpoint(spark):
    checkpoint_file = (
        materialize(spark.range(3))
        ._jdf.queryExecution()
        .logical()
        .rdd()
        .getCheckpointFile()
    )
    assert get_checkpoint_dir(spark) in checkpoint_file.get()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
