"""Recommend unvisited pages using cluster-based collaborative filtering."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, HashingTF, Normalizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    col,
    collect_list,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tallyhouse.operators.joins import lookup_join
from tallyhouse.schemas import USER_KEY
from tallyhouse.scratch import Scratch

NUM_CLUSTERS = 48
NUM_PAGE_FEATURES = 1 << 13
# Prior weight, in users, that shrinks the scores of small clusters towards global popularity.
PRIOR_USERS = 20


def page_recommendations(
    events: DataFrame, pages: DataFrame, top_k: int = 10, n_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Return the top unvisited pages for each user with an event, ranked from `place` 1.

    Users are clustered by the pages they visit, and pages are ranked within each cluster by
    visitor count. A user who has visited n pages only needs the cluster's top n + `top_k` as
    candidates, which avoids scoring every user against every page.
    """
    scratch = Scratch(events.sparkSession)
    catalogue_df = pages.select(col("id").alias("page_id"))
    visits_df = lookup_join(
        events.select(*USER_KEY, "page_id").distinct(),
        catalogue_df.withColumn("known_page", col("page_id")),
        ["page_id"],
        "left",
        spread_by="user_id",
    )
    # Only known pages are collected, so each user's array is bounded by the catalogue size.
    user_pages_df = visits_df.groupBy(USER_KEY).agg(
        collect_list("known_page").alias("seen")
    )
    users_df = scratch.materialize(
        _cluster_users(scratch.materialize(user_pages_df), n_clusters)
    )
    rankings_df = scratch.materialize(_rank_pages(users_df, catalogue_df, n_clusters))
    max_rank = users_df.agg(zeroifnull(F.max(size("seen")))).first()[0] + top_k
    top_pages_df = scratch.materialize(
        rankings_df.filter(col("rank") <= max_rank)
        .groupBy("taste")
        .agg(
            sort_array(collect_list(struct("rank", "page_id")))["page_id"].alias("best")
        )
    )
    candidates = F.slice("best", 1, size("seen") + top_k)
    # Events with a null project or user id may come from several users, so they exclude no pages.
    is_anonymous = col("project").isNull() | col("user_id").isNull()
    unseen_pages = when(is_anonymous, candidates).otherwise(
        array_except(candidates, "seen")
    )
    return (
        lookup_join(users_df, top_pages_df, ["taste"], spread_by="user_id")
        .select(
            *USER_KEY,
            posexplode(F.slice(unseen_pages, 1, top_k)).alias("index", "page_id")
        )
        .select(*USER_KEY, (col("index") + 1).alias("place"), "page_id")
    )


def _cluster_users(users_df: DataFrame, n_clusters: int) -> DataFrame:
    """Cluster users by visited pages, using IDF to down-weight common, uninformative pages."""
    if users_df.isEmpty():
        return users_df.withColumn("taste", lit(0))
    hasher = HashingTF(
        inputCol="seen", outputCol="visited", numFeatures=NUM_PAGE_FEATURES, binary=True
    )
    tf_df = hasher.transform(users_df)
    tfidf_df = IDF(inputCol="visited", outputCol="weighted").fit(tf_df).transform(tf_df)
    features_df = Normalizer(inputCol="weighted", outputCol="features").transform(
        tfidf_df
    )
    kmeans = KMeans(
        k=n_clusters,
        predictionCol="taste",
        initMode="random",
        solver="row",
        maxIter=12,
        seed=1,
    )
    return (
        kmeans.fit(features_df)
        .transform(features_df)
        .select(*users_df.columns, "taste")
    )


def _rank_pages(
    users_df: DataFrame, catalogue_df: DataFrame, n_clusters: int
) -> DataFrame:
    """Rank every page within each cluster by its smoothed visitor count."""
    cluster_ids = explode(sequence(lit(0), lit(n_clusters - 1)))
    visits_df = users_df.select(
        "taste", explode("seen").alias("page_id"), lit(1).alias("n_users")
    )
    global_visit_rate = F.sum("n_users").over(Window.partitionBy("page_id")) / max(
        users_df.count(), 1
    )
    rank_window = Window.partitionBy("taste").orderBy(desc("score"), "page_id")
    return (
        visits_df.union(catalogue_df.select(cluster_ids, "page_id", lit(0)))
        .groupBy("taste", "page_id")
        .agg(F.sum("n_users").alias("n_users"))
        .withColumn("score", col("n_users") + PRIOR_USERS * global_visit_rate)
        .select("taste", "page_id", row_number().over(rank_window).alias("rank"))
    )
