"""Channel store maintenance: insert, refresh, merge, delete and compare.

The store holds one or more document rows per channel, keyed by
``(channel_id, part)``. Every change replaces all rows of a channel together:
the store is anti-joined on ``channel_id`` and the new documents are unioned
in, so a channel never mixes parts of two harvests. Per-channel counts are
aggregated before they meet another table, so joins see one row per channel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelhouse.functions import counter


def stored_channels(store: DataFrame) -> DataFrame:
    """Per stored channel: its number of video and comment entries over all its rows."""
    return store.groupBy("channel_id").agg(
        F.sum(F.size("videos_details")).cast("bigint").alias("n_videos"),
        F.sum(F.size("comment_details")).cast("bigint").alias("n_comments"))


def replace_channels(store: DataFrame, fresh_docs: DataFrame,
                     replaced: DataFrame | None = None) -> DataFrame:
    """The store with every channel in ``fresh_docs`` replaced (or added) as a whole.

    ``replaced`` may name more channel ids, which are then removed.
    """
    gone = fresh_docs if replaced is None else replaced
    keep = store.join(gone.select("channel_id").distinct(), "channel_id", "left_anti")
    return keep.unionByName(fresh_docs.select(*store.columns))


def harvest_new_report(harvested: DataFrame, current: DataFrame, store: DataFrame) -> DataFrame:
    """Per harvested channel not yet stored: inserted with its counts, or rejected.

    ``harvested`` lists every harvested channel id; ``current`` the accepted
    newest harvest per channel with its item counts.
    """
    new = harvested.select("channel_id").distinct().join(
        store.select("channel_id").distinct(), "channel_id", "left_anti")
    return (new.join(current, "channel_id", "left")
            .select("channel_id",
                    F.when(F.col("harvested_at").isNotNull(), "inserted").otherwise("rejected")
                    .alias("status"),
                    "harvested_at", "n_videos", "n_comments"))


def refresh_report(current: DataFrame, store: DataFrame) -> DataFrame:
    """Per stored channel: refreshed from its current harvest or kept, and its entry counts."""
    stored = stored_channels(store)
    cur = current.select("channel_id", "harvested_at", F.col("n_videos").alias("_hv"),
                         F.col("n_comments").alias("_hc"))
    j = stored.join(cur, "channel_id", "left")
    refreshed = F.col("harvested_at").isNotNull()
    return j.select("channel_id", refreshed.alias("refreshed"), "harvested_at",
                    F.when(refreshed, F.col("_hv")).otherwise(F.col("n_videos")).alias("n_videos"),
                    F.when(refreshed, F.col("_hc")).otherwise(F.col("n_comments"))
                    .alias("n_comments"))


def upsert_report(current: DataFrame, store: DataFrame) -> DataFrame:
    """Per channel stored or freshly harvested: where its merged document comes from."""
    stored = stored_channels(store).select(
        "channel_id", F.col("n_videos").alias("_sv"), F.col("n_comments").alias("_sc"))
    j = stored.join(current, "channel_id", "full")
    fresh = F.col("harvested_at").isNotNull()
    return j.select("channel_id",
                    F.when(fresh, "harvest").otherwise("store").alias("source"), "harvested_at",
                    F.when(fresh, F.col("n_videos")).otherwise(F.col("_sv")).alias("n_videos"),
                    F.when(fresh, F.col("n_comments")).otherwise(F.col("_sc")).alias("n_comments"))


def split_known_channels(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Each add request marked known (stored, to refresh) or not (to harvest), by exact id."""
    adds = requests.filter(F.col("action") == "add").select(
        "request_id", F.col("channel_id").alias("requested_id"))
    ids = store.select(F.col("channel_id").alias("_id")).distinct()
    j = adds.join(ids, F.col("requested_id") == F.col("_id"), "left")
    return j.select("request_id", "requested_id", F.col("_id").isNotNull().alias("known"))


def delete_names(requests: DataFrame) -> DataFrame:
    """Distinct names of delete requests, as typed (null names match nothing)."""
    return (requests.filter((F.col("action") == "delete") & F.col("channel_name").isNotNull())
            .select("channel_name").distinct())


def names_in_documents(store: DataFrame) -> DataFrame:
    """(name, channel_id) for every channel-entry or video-entry name of each document."""
    names = F.array_distinct(F.concat(
        F.coalesce(F.col("channel_details")["channel_name"], F.array()),
        F.coalesce(F.col("videos_details")["Channel_Name"], F.array())))
    return (store.select("channel_id", F.explode(names).alias("channel_name"))
            .filter(F.col("channel_name").isNotNull()).distinct())


def matched_documents(names: DataFrame, store: DataFrame) -> DataFrame:
    """(channel_name, channel_id) for each requested name and each channel it matches."""
    return names_in_documents(store).join(names, "channel_name", "left_semi")


def delete_snapshots_report(names: DataFrame, matches: DataFrame) -> DataFrame:
    """Matched (name, channel) pairs, plus (name, null) for names matching nothing."""
    unmatched = names.join(matches, "channel_name", "left_anti").select(
        "channel_name", F.lit(None).cast("string").alias("channel_id"))
    return matches.select("channel_name", "channel_id").unionByName(unmatched)


def refresh_changes(store: DataFrame, current: DataFrame, harvest_videos: DataFrame) -> DataFrame:
    """Per (channel, video) on either side: added, removed or kept by a refresh.

    ``harvest_videos`` has (channel_id, video_id, views) of the current
    harvests' video items, keyed by the harvested channel. Only channels both
    stored and with a current harvest are compared. A video twice on one side
    counts once with its greatest views.
    """
    both = (store.select("channel_id").distinct()
            .join(current.select("channel_id"), "channel_id", "left_semi"))
    stored = store.join(both, "channel_id", "left_semi").select(
        "channel_id", F.inline(F.arrays_zip(F.col("videos_details")["Video_Id"].alias("video_id"),
                                            F.col("videos_details")["Views"].alias("views_text"))))
    before = (stored.filter(F.col("video_id").isNotNull())
              .groupBy("channel_id", "video_id")
              .agg(F.max(counter("views_text")).alias("views_before"), F.max(F.lit(True)).alias("_b")))
    after = (harvest_videos.join(both, "channel_id", "left_semi")
             .filter(F.col("video_id").isNotNull())
             .groupBy("channel_id", "video_id").agg(F.max("views").alias("views_after"),
                                                    F.max(F.lit(True)).alias("_a")))
    j = before.join(after, ["channel_id", "video_id"], "full")
    change = (F.when(F.col("_b").isNull(), "added").when(F.col("_a").isNull(), "removed")
              .otherwise("kept"))
    return j.select("channel_id", "video_id", change.alias("change"), "views_before",
                    "views_after")


def request_steps(requests: DataFrame, stored_names: DataFrame, fresh_names: DataFrame,
                  stored: DataFrame, loadable: DataFrame) -> DataFrame:
    """What each request meets and does, one row per request and channel it may touch.

    A channel is absent, 'stored' (as before the log) or 'fresh' (loaded from
    its harvest by an add), and a delete removes it if it has that name at that
    moment. ``stored_names`` and ``fresh_names`` hold (channel_id, channel_name)
    of the two documents; ``stored`` and ``loadable`` the channel_id of
    channels in the store and of those with a harvest to load. Returns
    request_id, channel_id, is_add, ``before`` and ``after`` (the states), acts,
    and ``at``, which orders the log.
    """
    no = F.lit(False)
    at = F.struct("requested_at", "request_id").alias("at")
    adds = (requests.filter(F.col("action") == "add").join(loadable, "channel_id", "left_semi")
            .select("request_id", "channel_id", at, F.lit(True).alias("is_add"),
                    no.alias("hits_stored"), no.alias("hits_fresh")))
    names = (stored_names.select("channel_id", "channel_name", F.lit(True).alias("s"), no.alias("f"))
             .unionByName(fresh_names.select("channel_id", "channel_name", no.alias("s"),
                                             F.lit(True).alias("f")))
             .groupBy("channel_id", "channel_name")
             .agg(F.max("s").alias("hits_stored"), F.max("f").alias("hits_fresh")))
    deletes = (requests.filter(F.col("action") == "delete").drop("channel_id")
               .join(names, "channel_name")
               .select("request_id", "channel_id", at, no.alias("is_add"), "hits_stored", "hits_fresh"))
    known = stored.select("channel_id").distinct().withColumn("_stored", F.lit(True))
    steps = adds.unionByName(deletes).join(known, "channel_id", "left")

    earlier = (Window.partitionBy("channel_id").orderBy("at")
               .rowsBetween(Window.unboundedPreceding, -1))
    # From the first add on, only adds and deletes of the fresh names matter.
    loaded = F.coalesce(F.max("is_add").over(earlier), no)
    fresh = F.last(F.when(F.col("is_add"), True).when(F.col("hits_fresh"), False), True).over(earlier)
    removed = F.coalesce(F.max("hits_stored").over(earlier), no)
    before = (F.when(loaded, F.when(fresh, "fresh").otherwise("absent"))
              .when(F.col("_stored") & ~removed, "stored").otherwise("absent"))
    acts = (F.col("is_add") | ((F.col("before") == "stored") & F.col("hits_stored"))
            | ((F.col("before") == "fresh") & F.col("hits_fresh")))
    after = F.when(F.col("is_add"), "fresh").when(F.col("acts"), "absent").otherwise(F.col("before"))
    return (steps.withColumn("before", before).withColumn("acts", acts).withColumn("after", after)
            .select("request_id", "channel_id", "at", "is_add", "before", "acts", "after"))


def request_outcomes(requests: DataFrame, steps: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per request with what it did.

    add: 'refreshed', 'inserted', 'rejected' (harvested, but nothing to load;
    with the newest harvest's reason) or 'unknown' (never harvested). delete:
    'deleted' with the number of channels removed, else 'no_match'.
    """
    done = steps.groupBy("request_id").agg(
        F.max(F.when(F.col("is_add"), F.col("before") != "absent")).alias("_known"),
        F.count_if(F.col("acts") & ~F.col("is_add")).alias("_removed"))
    judged = outcomes.groupBy("channel_id").agg(
        F.max_by("reason", "harvested_at").alias("_reason"), F.lit(True).alias("_harvested"))
    is_add, is_delete = F.col("action") == "add", F.col("action") == "delete"
    outcome = (F.when(is_add, F.when(F.col("_known"), "refreshed").when(~F.col("_known"), "inserted")
                      .when(F.col("_harvested"), "rejected").otherwise("unknown"))
               .when(is_delete, F.when(F.col("_removed") > 0, "deleted").otherwise("no_match"))
               .otherwise("ignored"))
    return (requests.join(done, "request_id", "left").join(judged, "channel_id", "left")
            .withColumn("outcome", outcome)
            .select("request_id", "requested_at", "action", "channel_id", "channel_name", "outcome",
                    F.when(F.col("outcome") == "rejected", F.col("_reason")).alias("reason"),
                    F.when(is_delete, F.coalesce("_removed", F.lit(0).cast("bigint")))
                    .alias("channels_matched")))
