"""Graph analysis of accounts linked by shared devices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from showtally.functions.tokens import is_device_identity, token_account
from showtally.operators.components import connected_components
from showtally.operators.frames import filter_not_null
from showtally.operators.salting import SaltedFrame
from showtally.operators.series import align_series
from showtally.settings import LOGIN
from showtally.sinks.parquet import PartitionedTable
from showtally.sources.inputs import Sources
from showtally.workspace import materialize_as_parquet, make_unique_path


def device_links(sources: Sources) -> DataFrame:
    """Return distinct account-device pairs for active and login devices, with ids as strings."""
    accounts = sources.accounts
    active_links = filter_not_null(accounts, "active_device").select(
        "uuid", F.col("active_device").cast("string").alias("device")
    )
    login_links = (
        sources.auth_events(LOGIN)
        .filter(is_device_identity())
        .select(token_account("token").alias("uuid"), F.col("identity").alias("device"))
        .distinct()
        .join(accounts, "uuid", "left_semi")
    )
    return active_links.unionByName(login_links).distinct()


def account_clusters(accounts: DataFrame, links: DataFrame) -> DataFrame:
    """Return every account with its cluster's id (lowest uuid), account count and device count.

    Accounts that share a device are linked to the lowest uuid among them rather than pairwise.
    """
    links = materialize_as_parquet(links)
    owners = materialize_as_parquet(
        links.groupBy("device").agg(F.min("uuid").alias("owner"))
    )
    components = connected_components(
        SaltedFrame(links, "device").join(owners).select("uuid", "owner")
    )
    members = materialize_as_parquet(
        align_series(
            accounts.select("uuid"),
            components.toDF("uuid", "component"),
            owners.groupBy(F.col("owner").alias("uuid")).agg(
                F.count("*").alias("devices")
            ),
            keys=["uuid"],
        ).withColumn("component", F.coalesce("component", "uuid"))
    )
    clusters = members.groupBy("component").agg(
        F.min("uuid").alias("cluster_id"),
        F.count("*").alias("cluster_accounts"),
        F.coalesce(F.sum("devices"), F.lit(0)).alias("cluster_devices"),
    )
    labelled = SaltedFrame(members, "component").join(clusters)
    return labelled.select("uuid", "cluster_id", "cluster_accounts", "cluster_devices")


def robot_distances(links: DataFrame, devices: DataFrame) -> DataFrame:
    """Find the accounts reachable from a robot through shared devices, by breadth-first search.

    Each BFS level is stored in its own partition. A level's neighbours can only be in the previous,
    same or next level, so each iteration reads just the last two, regardless of search depth.
    """
    spark = links.sparkSession
    links = materialize_as_parquet(links)
    robots = (
        devices.filter("is_robot")
        .select(
            F.col("did").cast("string").alias("device"),
            F.col("did").alias("nearest_robot"),
        )
        .distinct()
    )
    shared_devices = (
        links.groupBy("device").count().filter(F.col("count") > 1).select("device")
    )
    all_links = SaltedFrame(links, "device")
    shared_links = materialize_as_parquet(all_links.join(shared_devices))
    schema = "uuid string, hops int, nearest_robot bigint"
    visited = PartitionedTable(
        spark, make_unique_path(spark, "robot-hops"), schema, ("hops",)
    )

    def select_min_robot(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).agg(F.min("nearest_robot").alias("nearest_robot"))

    with (
        SaltedFrame(shared_links, "uuid").pinned() as by_account,
        SaltedFrame(shared_links, "device").pinned() as by_device,
    ):
        hops, discovered = 0, select_min_robot(all_links.join(robots), "uuid")
        while True:
            visited.replace_partitions(discovered.withColumn("hops", F.lit(hops)))
            frontier = visited.read(only=[hops])
            if frontier.isEmpty():
                return visited.read()
            neighbours = by_device.join(
                select_min_robot(by_account.join(frontier), "device")
            )
            recent_levels = visited.read(only=[hops - 1, hops])
            hops, discovered = hops + 1, select_min_robot(neighbours, "uuid").join(
                recent_levels, "uuid", "left_anti"
            )


def query_account_device_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts connected by shared devices, to count people rather than accounts."""
    sources = Sources.parquet(spark, data_dir)
    return account_clusters(sources.accounts, device_links(sources))


def query_robot_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of shared-device hops from an account to the nearest robot device."""
    sources = Sources.parquet(spark, data_dir)
    return robot_distances(device_links(sources), sources.devices)
