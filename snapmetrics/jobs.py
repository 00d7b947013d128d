"""Runnable jobs: one function per report, taking (spark, location).

``location`` is the folder holding the social tables as
``{location}/{table}.parquet``. Each job reads what it needs through
:func:`snapmetrics.sources.tables.load_dataset`, runs its operator and
returns a lazy DataFrame. Jobs whose purpose includes writing (updates,
keyed tables, consolidated tables) write to a fresh folder under the
session's checkpoint folder and return the table read back from it.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession

from snapmetrics.operators import activity as A
from snapmetrics.operators import attribution as AT
from snapmetrics.operators import campaigns as C
from snapmetrics.operators import canonical as K
from snapmetrics.operators import cleaning as CL
from snapmetrics.operators import collaborations as CO
from snapmetrics.operators import content as T
from snapmetrics.operators import creators as CR
from snapmetrics.operators import engagement as E
from snapmetrics.operators import estimates as X
from snapmetrics.operators import graph as G
from snapmetrics.operators import graph_algorithms as GA
from snapmetrics.operators import hashtag_pairs as H
from snapmetrics.operators import interactions as I
from snapmetrics.operators import likes as L
from snapmetrics.operators import models as ML
from snapmetrics.operators import moderation as MO
from snapmetrics.operators import quality as Q
from snapmetrics.operators import recommend as R
from snapmetrics.operators import trends as TR
from snapmetrics.operators import updates as U
from snapmetrics.operators import winback as W
from snapmetrics.plans.storage import fresh_location, write_parquet
from snapmetrics.schemas import KEYS, TABLE_NAMES, VARCHAR_LIMITS
from snapmetrics.sources.tables import load_dataset
from snapmetrics.streaming import engagement as SE
from snapmetrics.streaming import likes as SL
from snapmetrics.streaming.core import run_available, stream_table


def _t(spark: SparkSession, location: str):
    return load_dataset(spark, location)


# Data-quality audits -------------------------------------------------------

def null_users(spark, location):
    return Q.null_users(_t(spark, location).users)


def null_photos(spark, location):
    return Q.null_photos(_t(spark, location).photos)


def null_comments(spark, location):
    return Q.null_comments(_t(spark, location).comments)


def null_likes(spark, location):
    return Q.null_likes(_t(spark, location).likes)


def null_follows(spark, location):
    return Q.null_follows(_t(spark, location).follows)


def null_tags(spark, location):
    return Q.null_tags(_t(spark, location).tags)


def null_photo_tags(spark, location):
    return Q.null_photo_tags(_t(spark, location).photo_tags)


def duplicate_usernames(spark, location):
    return Q.duplicate_usernames(_t(spark, location).users)


def duplicate_image_urls(spark, location):
    return Q.duplicate_image_urls(_t(spark, location).photos)


def duplicate_comments(spark, location):
    return Q.duplicate_comments(_t(spark, location).comments)


def duplicate_tag_names(spark, location):
    return Q.duplicate_tag_names(_t(spark, location).tags)


def audit_report(spark, location):
    """Run all eleven audits and write the summary as a table."""
    summary = Q.audit_summary(_t(spark, location))
    return write_parquet(summary.coalesce(1), fresh_location(spark, "audit_report"))


def orphan_references(spark, location):
    return Q.orphan_references(_t(spark, location))


def self_engagement_audit(spark, location):
    t = _t(spark, location)
    return Q.self_engagement_audit(t.photos, t.likes, t.comments, t.follows)


def load_social_tables(spark, location):
    """Read all nine tables with their declared schemas; report counts and key violations."""
    return Q.table_key_report(load_dataset(spark, location, eager=True), TABLE_NAMES)


# User activity ---------------------------------------------------------------

def activity_distribution(spark, location):
    t = _t(spark, location)
    return A.activity_distribution(t.users, t.photos, t.likes, t.comments)


def user_activity_totals(spark, location):
    t = _t(spark, location)
    return A.user_activity_totals(t.users, t.photos, t.likes, t.comments)


def users_never_liked(spark, location):
    t = _t(spark, location)
    return A.users_never_liked(t.users, t.likes)


def low_activity_users(spark, location):
    t = _t(spark, location)
    return A.low_activity_users(t.users, t.photos, t.likes, t.comments)


def user_segments(spark, location):
    t = _t(spark, location)
    return A.user_segments(t.users, t.photos, t.likes, t.comments)


def user_engagement_profile(spark, location):
    t = _t(spark, location)
    return A.user_engagement_profile(t.users, t.photos, t.likes, t.comments, t.follows)


def signup_cohort_activity(spark, location):
    t = _t(spark, location)
    return A.signup_cohort_activity(t.users, t.photos, t.likes, t.comments)


def daily_activity_trend(spark, location):
    t = _t(spark, location)
    return A.daily_activity_trend(t.photos, t.likes, t.comments, t.follows)


# Creator engagement ------------------------------------------------------------

def creator_engagement_rank(spark, location):
    t = _t(spark, location)
    return E.creator_engagement_rank(t.users, t.photos, t.likes, t.comments)


def creator_engagement_dense_rank(spark, location):
    t = _t(spark, location)
    return E.creator_engagement_dense_rank(t.users, t.photos, t.likes, t.comments)


def engagement_per_post(spark, location):
    t = _t(spark, location)
    return E.engagement_per_post(t.users, t.photos, t.likes, t.comments)


def user_value_tiers(spark, location):
    t = _t(spark, location)
    return E.user_value_tiers(t.users, t.photos, t.likes, t.comments)


def monthly_creator_dense_rank(spark, location):
    t = _t(spark, location)
    return E.monthly_creator_dense_rank(t.users, t.photos, t.likes, t.comments)


def post_engagement(spark, location):
    t = _t(spark, location)
    return E.post_engagement(t.photos, t.likes, t.comments, t.photo_tags)


def top_posts_per_creator(spark, location):
    t = _t(spark, location)
    return E.top_posts_per_creator(t.photos, t.likes)


def hot_photos(spark, location):
    return E.hot_photos(_t(spark, location).likes)


def approx_creator_likers(spark, location):
    t = _t(spark, location)
    return X.approx_creator_likers(t.photos, t.likes, t.comments)


def approx_hourly_likers(spark, location):
    return X.approx_hourly_likers(_t(spark, location).likes)


def engagement_quantiles(spark, location):
    t = _t(spark, location)
    return T.engagement_quantiles(t.photos, t.likes)


# Follow graph ------------------------------------------------------------------

def follow_degrees(spark, location):
    t = _t(spark, location)
    return G.follow_degrees(t.users, t.follows)


def follow_backs(spark, location):
    t = _t(spark, location)
    return G.follow_backs(t.users, t.follows)


def influencer_scores(spark, location):
    t = _t(spark, location)
    return G.influencer_scores(t.users, t.photos, t.likes, t.comments, t.follows)


def brand_ambassadors(spark, location):
    t = _t(spark, location)
    return G.brand_ambassadors(t.users, t.follows, t.photos)


def reciprocal_follow_pairs(spark, location):
    return G.reciprocal_follow_pairs(_t(spark, location).follows)


def follower_growth_monthly(spark, location):
    return G.follower_growth_monthly(_t(spark, location).follows)


# Content, hashtags and timing ------------------------------------------------------

def avg_tags_per_post(spark, location):
    t = _t(spark, location)
    return T.avg_tags_per_post(t.photos, t.photo_tags)


def tag_usage(spark, location):
    t = _t(spark, location)
    return T.tag_usage(t.tags, t.photo_tags)


def tag_avg_engagement(spark, location):
    t = _t(spark, location)
    return T.tag_avg_engagement(t.tags, t.photo_tags, t.photos, t.likes, t.comments)


def tag_total_engagement(spark, location):
    t = _t(spark, location)
    return T.tag_total_engagement(t.tags, t.photo_tags, t.photos, t.likes, t.comments)


def tag_monthly_trend(spark, location):
    t = _t(spark, location)
    return T.tag_monthly_trend(t.tags, t.photo_tags, t.photos)


def content_types(spark, location):
    return T.content_types(_t(spark, location).photos)


def hourly_engagement(spark, location):
    t = _t(spark, location)
    return T.hourly_engagement(t.likes, t.comments)


def content_type_report(spark, location):
    """Backfill content types, write the backfilled photos, then report from the written copy."""
    t = _t(spark, location)
    filled = write_parquet(U.backfill_content_type(t.photos),
                           fresh_location(spark, "photos_backfilled"))
    return T.content_type_report(filled, t.likes, t.comments)


# Spelling-insensitive keys --------------------------------------------------------

def duplicate_usernames_folded(spark, location):
    return K.duplicate_usernames_folded(_t(spark, location).users)


def tag_canonical_ids(spark, location):
    """Compute the canonical hashtag id of every tag and write the mapping table."""
    mapping = K.tag_canonical_ids(_t(spark, location).tags)
    return write_parquet(mapping, fresh_location(spark, "tag_canonical_ids"))


def tag_usage_canonical(spark, location):
    t = _t(spark, location)
    return K.tag_usage_canonical(t.tags, t.photo_tags, t.photos)


def interaction_types_folded(spark, location):
    return K.interaction_types_folded(_t(spark, location).user_interactions)


# Updates, keyed tables and the like log ----------------------------------------------

def backfill_content_type(spark, location):
    """Write photos with missing content types filled in to a new location."""
    filled = U.backfill_content_type(_t(spark, location).photos)
    return write_parquet(filled, fresh_location(spark, "photos_backfilled"))


def relabel_interactions(spark, location):
    """Write the interaction log with Like relabelled to Heart to a new location."""
    relabelled = U.relabel_interactions(_t(spark, location).user_interactions)
    return write_parquet(relabelled, fresh_location(spark, "interactions_relabelled"))


def interaction_type_summary(spark, location):
    return I.interaction_type_summary(_t(spark, location).user_interactions)


def _table_name(prefix: str) -> str:
    return re.sub(r"\W", "_", f"{prefix}_{uuid.uuid4().hex[:12]}")


def load_campaign_table(spark, location):
    """Create a keyed campaign table and append every delivered row as one batch."""
    name = "ad_campaigns"
    return U.load_keyed_table(spark, _table_name(name), _t(spark, location).ad_campaigns,
                              KEYS[name][0], fresh_location(spark, name), VARCHAR_LIMITS[name])


def load_interaction_table(spark, location):
    """Create a keyed interaction table and append every logged row as one batch."""
    name = "user_interactions"
    return U.load_keyed_table(spark, _table_name(name), _t(spark, location).user_interactions,
                              KEYS[name][0], fresh_location(spark, name), VARCHAR_LIMITS[name])


def campaign_performance(spark, location):
    return C.campaign_performance(_t(spark, location).ad_campaigns)


def like_state(spark, location):
    """Consolidate the like log per (liker, photo) and write the table."""
    state = L.like_state(_t(spark, location).likes)
    return write_parquet(state, fresh_location(spark, "like_state"))


def quarantine_likes(spark, location):
    """Write valid likes and quarantined ones to a folder each, in one pass; return both, tagged."""
    t = _t(spark, location)
    classified = L.classify_likes(t.likes, t.users, t.photos)
    table = fresh_location(spark, "likes_checked")
    marked = classified.withColumn("quarantined", classified["reason"].isNotNull())
    marked.write.mode("errorifexists").partitionBy("quarantined").parquet(table)
    return spark.read.parquet(table).drop("quarantined")


def like_sessions(spark, location):
    return L.like_sessions(_t(spark, location).likes)


# Graph algorithms ---------------------------------------------------------------------

def follower_pagerank(spark, location):
    t = _t(spark, location)
    return GA.follower_pagerank(t.users, t.follows)


def follow_components(spark, location):
    t = _t(spark, location)
    return GA.follow_components(t.users, t.follows)


def follow_triangles(spark, location):
    t = _t(spark, location)
    return GA.follow_triangles(t.users, t.follows)


def follow_suggestions(spark, location):
    t = _t(spark, location)
    return GA.follow_suggestions(t.users, t.follows)


def two_hop_reach(spark, location):
    t = _t(spark, location)
    return GA.two_hop_reach(t.users, t.follows)


def similar_creators(spark, location):
    t = _t(spark, location)
    return GA.similar_creators(t.users, t.follows)


# Streaming jobs -------------------------------------------------------------------------
# Each run drains the input available now (trigger ``availableNow``) into ``state``, a folder
# holding the output tables and the checkpoints. A run on the folder of an earlier one resumes
# where that stopped; without a folder, a job starts afresh in a new one.

def _drain(queries) -> None:
    for query in queries if isinstance(queries, list) else [queries]:
        run_available(query)


def like_ingest_dedup(spark, location, state=None):
    """Ingest the like log as a stream into a clean table of distinct like events."""
    root = state or fresh_location(spark, "like_ingest_dedup")
    _drain(SL.ingest_likes(stream_table(spark, location, "likes"), f"{root}/table",
                           f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")


def stream_photo_like_counts(spark, location, state=None):
    """Keep running like rows and distinct likers per photo over the like stream."""
    root = state or fresh_location(spark, "stream_photo_like_counts")
    _drain(SL.photo_like_counts(stream_table(spark, location, "likes"), f"{root}/table",
                                f"{root}/checkpoint"))
    return SL.read_photo_like_counts(spark, f"{root}/table")


def stream_hourly_like_windows(spark, location, state=None):
    """Count likes per one-hour event-time window from the like stream, late rows included."""
    root = state or fresh_location(spark, "stream_hourly_like_windows")
    _drain(SL.hourly_like_windows(stream_table(spark, location, "likes"), f"{root}/table",
                                  f"{root}/checkpoint"))
    return SL.read_hourly_like_windows(spark, f"{root}/table")


def stream_creator_engagement(spark, location, state=None):
    """Maintain each creator's distinct likers and comments as likes and comments stream in."""
    t = _t(spark, location)
    root = state or fresh_location(spark, "stream_creator_engagement")
    _drain(SE.creator_engagement(stream_table(spark, location, "likes"),
                                 stream_table(spark, location, "comments"), t.photos,
                                 f"{root}/table", f"{root}/checkpoint"))
    return SE.read_creator_engagement(spark, f"{root}/table", t.users, t.photos)


def stream_follow_backs(spark, location, state=None):
    """Detect follow-backs as follows stream in, late follows included."""
    t = _t(spark, location)
    root = state or fresh_location(spark, "stream_follow_backs")
    _drain(SE.follow_backs(stream_table(spark, location, "follows"),
                           stream_table(spark, location, "follows"), t.users,
                           f"{root}/table", f"{root}/checkpoint"))
    return spark.read.parquet(f"{root}/table")


def stream_interaction_dedup(spark, location, state=None):
    """De-duplicate the interaction stream and count distinct interactions per type."""
    root = state or fresh_location(spark, "stream_interaction_dedup")
    _drain(SE.interaction_dedup(stream_table(spark, location, "user_interactions"),
                                f"{root}/table", f"{root}/counts", f"{root}/checkpoint"))
    return SE.read_interaction_counts(spark, f"{root}/counts")


# Communities, moderation and learned summaries --------------------------------------------

def follower_community_labels(spark, location):
    t = _t(spark, location)
    return GA.follower_community_labels(t.users, t.follows)


def spam_comment_scores(spark, location):
    t = _t(spark, location)
    return MO.spam_comment_scores(t.comments, t.users)


def user_activity_clusters(spark, location):
    t = _t(spark, location)
    return ML.user_activity_clusters(t.users, t.photos, t.likes, t.comments, t.follows)


def daily_like_forecast(spark, location):
    return ML.daily_like_forecast(_t(spark, location).likes)


def like_recommendations(spark, location):
    """Recommend unliked photos from creators each user already likes, learned from likes."""
    t = _t(spark, location)
    return R.like_recommendations(t.likes, t.photos)


# Creators over time ----------------------------------------------------------

def creator_retention_curve(spark, location):
    t = _t(spark, location)
    return CR.creator_retention_curve(t.users, t.photos)


def user_photo_tag_totals(spark, location):
    t = _t(spark, location)
    return CR.user_photo_tag_totals(t.users, t.photos, t.likes, t.comments, t.photo_tags)


def creator_engagement_with_shares(spark, location):
    t = _t(spark, location)
    return CR.creator_engagement_with_shares(t.users, t.photos, t.likes, t.comments, t.user_interactions)


def content_type_activity_correlation(spark, location):
    t = _t(spark, location)
    return CR.content_type_activity_correlation(t.users, t.photos, t.likes, t.comments)


# Winning and keeping an audience ------------------------------------------------

def clean_social_tables(spark, location):
    """Write clean copies of the seven social tables and the rejected rows; one summary row per table."""
    return CL.clean_social_tables(spark, _t(spark, location), fresh_location(spark, "clean_social_tables"))


def follow_attribution(spark, location):
    t = _t(spark, location)
    return AT.follow_attribution(t.users, t.photos, t.likes, t.follows)


def reengagement_audience(spark, location):
    t = _t(spark, location)
    return W.reengagement_audience(t.users, t.photos, t.likes, t.comments, t.tags, t.photo_tags)


def churn_risk_scores(spark, location):
    t = _t(spark, location)
    return W.churn_risk_scores(t.users, t.photos, t.likes, t.comments)


def tag_cooccurrence_lift(spark, location):
    t = _t(spark, location)
    return H.tag_cooccurrence_lift(t.photos, t.tags, t.photo_tags)


def campaign_creator_selection(spark, location):
    t = _t(spark, location)
    return CO.campaign_creator_selection(t.users, t.photos, t.follows)


def campaign_audience_pagerank(spark, location):
    t = _t(spark, location)
    return CO.campaign_audience_pagerank(t.campaign_accounts, t.users, t.photos, t.follows)


def campaign_hashtag_fit(spark, location):
    t = _t(spark, location)
    return CO.campaign_hashtag_fit(t.campaign_accounts, t.users, t.photos, t.likes, t.comments, t.follows, t.tags, t.photo_tags)


# Trends ------------------------------------------------------------------------

def posting_hour_effect(spark, location):
    t = _t(spark, location)
    return TR.posting_hour_effect(t.users, t.photos, t.likes, t.comments)


def tag_burst_periods(spark, location):
    t = _t(spark, location)
    return TR.tag_burst_periods(t.photos, t.likes, t.comments, t.tags, t.photo_tags)


def engagement_concentration(spark, location):
    t = _t(spark, location)
    return TR.engagement_concentration(t.users, t.photos, t.likes, t.comments)
