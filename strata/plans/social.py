"""Social activity: follower graph degrees, commenter features and bot-like behaviour.

Comments are by far the largest table and a few accounts write a large share
of them, so every per-user and per-post figure is computed with aggregations
that combine on the map side before the shuffle, and comments are reduced to
(post, commenter) counts before they meet the posts table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType, TimestampNTZType

from strata.functions.dates import run_clock
from strata.functions.text import normalize_text
from strata.operators.aggregate import degree_counts, duplicate_text_counts
from strata.operators.relational import top_k
from strata.session import run_folder
from strata.sources.landing import read_table
from strata.sources.sinks import insert_rows, write_table

AS_OF = "2026-04-01 00:00:00"
WINDOW_DAYS = 7
# Bot score terms.
NEW_ACCOUNT_DAYS = 7
NEW_ACCOUNT_WEIGHT = 0.35
LOW_AUDIENCE_RATIO = 0.2
LOW_AUDIENCE_WEIGHT = 0.25
DUPLICATE_WEIGHT = 0.25
BURST_HIGH, BURST_HIGH_WEIGHT = 100, 0.15
BURST_LOW, BURST_LOW_WEIGHT = 30, 0.075
BOTLIKE_SCORE = 0.60
# Ranking of affected authors.
MIN_AUTHOR_COMMENTS = 20
TOP_AUTHORS = 50

ACTIVITY_LOG = (StructType().add("activity", StringType()).add("actor_id", LongType())
                .add("object_id", LongType()).add("activity_time", TimestampNTZType()))


def _shift(as_of: str, **delta) -> Column:
    t = dt.datetime.fromisoformat(as_of) - dt.timedelta(**delta)
    return run_clock(t)


def recent_comments(comments: DataFrame, as_of: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Comments from ``days`` before ``as_of`` on, with no upper bound (a literal
    lower bound, so the scan can skip row groups)."""
    return comments.where(F.col("created_at") >= _shift(as_of, days=days))


def distinct_users(users: DataFrame) -> DataFrame:
    """One row per user_id with its least created_at and handle."""
    return users.groupBy("user_id").agg(F.min("created_at").alias("created_at"),
                                        F.min("handle").alias("handle"))


def commenter_features_from(users: DataFrame, follows: DataFrame, comments: DataFrame,
                            as_of: str) -> DataFrame:
    """Per user who commented recently: age, audience, volume, duplicates and bursts."""
    recent = recent_comments(comments, as_of)
    last_day = _shift(as_of, hours=24)
    # One scan, two aggregation levels: (user, normalized text) first, so a
    # prolific account repeating few texts collapses on the map side; then
    # per user, where the groups of the first level are its distinct texts.
    per_text = (recent.groupBy("user_id", normalize_text("text").alias("_t"))
                .agg(F.count(F.lit(1)).alias("_n"),
                     F.count_if(F.col("created_at") >= last_day).alias("_n24")))
    volume = (per_text.groupBy("user_id")
              .agg(F.sum("_n").alias("total_comments_7d"),
                   F.sum("_n24").alias("comments_24h"),
                   F.count("_t").alias("_texts"))
              .withColumn("duplicate_count_7d", F.col("total_comments_7d") - F.col("_texts")))
    degrees = degree_counts(follows)
    people = distinct_users(users)
    # Whole second boundaries crossed, computed on the zone-free timestamps.
    age = F.timestamp_diff("SECOND", F.date_trunc("second", F.col("created_at")),
                           run_clock(as_of)) / F.lit(86400.0)
    return (people.join(volume, "user_id", "inner")
            .join(degrees, "user_id", "left")
            .select(F.col("user_id").alias("commenter_id"),
                    age.alias("account_age_days"),
                    F.coalesce("followers", F.lit(0)).cast("bigint").alias("followers"),
                    F.coalesce("followings", F.lit(0)).cast("bigint").alias("followings"),
                    F.col("total_comments_7d").cast("bigint").alias("total_comments_7d"),
                    F.col("duplicate_count_7d").cast("bigint").alias("duplicate_count_7d"),
                    F.col("comments_24h").cast("bigint").alias("comments_24h")))


def score_commenters(features: DataFrame) -> DataFrame:
    """Add the audience ratio, duplicate rate, capped bot score and the bot-like flag."""
    ff = F.col("followers") / (F.col("followings") + F.lit(1))
    dup_rate = F.col("duplicate_count_7d") / F.nullif(F.col("total_comments_7d"), F.lit(1))
    c24 = F.col("comments_24h")
    score = F.least(
        F.lit(1.0),
        F.when(F.col("account_age_days") < NEW_ACCOUNT_DAYS, NEW_ACCOUNT_WEIGHT).otherwise(0.0)
        + F.when(ff < LOW_AUDIENCE_RATIO, LOW_AUDIENCE_WEIGHT).otherwise(0.0)
        + F.lit(DUPLICATE_WEIGHT) * F.coalesce(dup_rate, F.lit(0.0))
        + F.when(c24 >= BURST_HIGH, BURST_HIGH_WEIGHT)
           .when(c24 >= BURST_LOW, BURST_LOW_WEIGHT).otherwise(0.0))
    return (features.withColumn("ff_ratio", ff.cast("double"))
            .withColumn("dup_rate", dup_rate.cast("double"))
            .withColumn("bot_score", score.cast("double"))
            .withColumn("is_botlike", F.col("bot_score") >= BOTLIKE_SCORE))


def rank_targets(users: DataFrame, follows: DataFrame, posts: DataFrame, comments: DataFrame,
                 scores: DataFrame, as_of: str, k: int = TOP_AUTHORS) -> DataFrame:
    """Post authors ranked by how much of their recent engagement is bot-like."""
    per_post = (recent_comments(comments, as_of)
                .groupBy("post_id", "user_id").agg(F.count(F.lit(1)).alias("n")))
    authors = posts.distinct().select("post_id", F.col("user_id").alias("author_id"))
    people = distinct_users(users).select(F.col("user_id").alias("author_id"),
                                          F.col("handle").alias("target_handle"))
    flags = scores.select(F.col("commenter_id").alias("user_id"), "is_botlike")
    per_author = (per_post.join(authors, "post_id")
                  .groupBy("author_id", "user_id").agg(F.sum("n").alias("n"))
                  .join(flags, "user_id")
                  .groupBy("author_id")
                  .agg(F.sum("n").cast("bigint").alias("total_recent_comments"),
                       F.sum(F.when(F.col("is_botlike"), F.col("n")).otherwise(0))
                        .cast("bigint").alias("botlike_comments"))
                  .where(F.col("total_recent_comments") >= MIN_AUTHOR_COMMENTS)
                  .join(people, "author_id"))
    followers = (follows.groupBy("followee_id").agg(F.count(F.lit(1)).alias("target_followers"))
                 .withColumnRenamed("followee_id", "author_id"))
    share = F.col("botlike_comments") / F.col("total_recent_comments")
    ranked = (per_author.join(followers, "author_id", "left")
              .select(F.col("author_id").alias("target_user_id"), "target_handle",
                      F.col("target_followers").cast("bigint").alias("target_followers"),
                      "total_recent_comments", "botlike_comments",
                      F.round(F.lit(100.0) * share, 2).alias("botlike_pct"),
                      F.round(F.coalesce(F.col("target_followers"), F.lit(0)) * share, 2)
                       .alias("impact_score")))
    return top_k(ranked, [F.col("impact_score").desc_nulls_last(),
                          F.col("botlike_pct").desc_nulls_last(),
                          F.col("target_followers").desc_nulls_first()], k)


def _tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


def follower_degree_counts(spark: SparkSession, folder: str) -> DataFrame:
    return degree_counts(read_table(spark, folder, "follows"))


def commenter_features(spark: SparkSession, folder: str) -> DataFrame:
    users, follows, comments = _tables(spark, folder, "users", "follows", "comments")
    return commenter_features_from(users, follows, comments, AS_OF)


def bot_score(spark: SparkSession, folder: str) -> DataFrame:
    return score_commenters(commenter_features(spark, folder))


def bot_target_ranking(spark: SparkSession, folder: str) -> DataFrame:
    users, follows, posts, comments = _tables(spark, folder, "users", "follows", "posts", "comments")
    scores = score_commenters(commenter_features_from(users, follows, comments, AS_OF))
    # Read from a table, the scores are a plain side of their join, so that a busy commenter's rows can be split.
    flags = write_table(scores.select("commenter_id", "is_botlike"), f"{run_folder(spark, 'social')}/commenter_flags")
    return rank_targets(users, follows, posts, comments, flags, AS_OF)


def social_orphan_check(spark: SparkSession, folder: str) -> DataFrame:
    """References to users or posts that do not exist, counted per missing value."""
    users, follows, posts, comments = _tables(spark, folder, "users", "follows", "posts", "comments")
    user_ids = users.select(F.col("user_id").alias("ref_id")).distinct()
    post_ids = posts.select(F.col("post_id").alias("ref_id")).distinct()
    refs = [("follows.follower_id", follows, "follower_id", user_ids),
            ("follows.followee_id", follows, "followee_id", user_ids),
            ("posts.user_id", posts, "user_id", user_ids),
            ("comments.user_id", comments, "user_id", user_ids),
            ("comments.post_id", comments, "post_id", post_ids)]
    parts = []
    for child, df, col, parent in refs:
        counted = (df.where(F.col(col).isNotNull())
                   .groupBy(F.col(col).alias("ref_id")).agg(F.count(F.lit(1)).alias("rows")))
        parts.append(counted.join(parent, "ref_id", "left_anti")
                     .select(F.lit(child).alias("child"), "ref_id", "rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def active_user_union(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct user ids seen in follows, posts or comments (each side deduplicated first)."""
    follows, posts, comments = _tables(spark, folder, "follows", "posts", "comments")
    ids = [follows.select(F.col("follower_id").alias("user_id")),
           follows.select(F.col("followee_id").alias("user_id")),
           posts.select("user_id"), comments.select("user_id")]
    out = ids[0].distinct()
    for d in ids[1:]:
        out = out.unionByName(d.distinct())
    return out.distinct()


def duplicate_comment_text_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Per commenter over all comments: rows, distinct normalized texts, repeats."""
    return duplicate_text_counts(read_table(spark, folder, "comments"), ["user_id"], "text")


def social_activity_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every sign-up, follow, post and comment in one typed table.

    Rows are inserted as they are, repeats and unknown references included; a
    missing time becomes the load time.
    """
    path = f"{run_folder(spark, 'social')}/activity_log"
    sources = {"users": ("signup", "user_id", None), "follows": ("follow", "follower_id", "followee_id"),
               "posts": ("post", "user_id", "post_id"), "comments": ("comment", "user_id", "comment_id")}
    for table, (activity, actor, target) in sources.items():
        rows = read_table(spark, folder, table).select(
            F.lit(activity), actor, F.col(target) if target else F.lit(None), "created_at")
        insert_rows(rows, path, ACTIVITY_LOG, {"activity_time": run_clock(AS_OF)})
    return spark.read.schema(ACTIVITY_LOG).parquet(path)
