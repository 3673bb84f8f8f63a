"""Ingest and harvest jobs over a folder of landed page tables, and store maintenance.

Maintenance jobs (insert, refresh, merge, delete) write the changed channels to
the store in their ``home`` folder and return their report; the next run with the
same ``home`` starts from there. Without one, a run gets a folder of its own. The per-harvest
judgement every one of them needs is computed once and written to the run's
folder, which also cuts its lineage before it feeds both the documents and the
report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelhouse import schemas
from channelhouse.functions import counter
from channelhouse.operators import harvest as H
from channelhouse.operators import store as S
from channelhouse.operators.warehouse import KeyViolation
from channelhouse.plans.home import ChannelHome
from channelhouse.session import new_work_dir
from channelhouse.sources import pages as P
from channelhouse.sources.tables import read_pages, read_table

PAGE_TABLES = ["channel_pages", "playlist_pages", "video_pages", "thread_pages"]
REJECTED = "rejected_harvests"


def _raw(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, t) for t in PAGE_TABLES]


# ---------------------------------------------------------------- ingest

def ingest_channel_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.ingest_channel_pages(read_pages(spark, tables_dir, "channel_pages"))


def uploads_playlists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.uploads_playlists(read_table(spark, tables_dir, "channel_pages"))


def ingest_playlist_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.ingest_playlist_items(read_pages(spark, tables_dir, "playlist_pages"))


def ingest_video_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.ingest_video_pages(read_pages(spark, tables_dir, "video_pages"))


def ingest_comment_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.ingest_comment_threads(read_pages(spark, tables_dir, "thread_pages"))


# ---------------------------------------------------------------- judgement

def triage_comment_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.triage_comment_errors(read_table(spark, tables_dir, "thread_pages"))


def harvest_outcomes(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """Judge every harvest; rejected ones are also set aside with their reason.

    ``ChannelHome.set_aside`` reads them from ``home``.
    """
    work = new_work_dir(spark, "harvest_outcomes")
    outcomes = _written(spark, H.harvest_outcomes(*_raw(spark, tables_dir)), f"{work}/outcomes")
    ChannelHome(spark, home or work).publish_beside({REJECTED: outcomes.where("not accepted")})
    return outcomes


def channel_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each channel's subscribers and views grew between its accepted harvests."""
    pages = _raw(spark, tables_dir)
    return H.channel_growth(H.harvest_outcomes(*pages), pages[0])


def resume_harvests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each interrupted harvest still has to ask for, so that it can go on instead of starting anew."""
    return H.open_requests(*_raw(spark, tables_dir))


def latest_good_harvest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.latest_good_harvest(H.harvest_outcomes(*_raw(spark, tables_dir)))


def _written(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.parquet(path)


class HarvestRun:
    """One maintenance run: its folder, the judged harvests and the current ones."""

    def __init__(self, spark: SparkSession, tables_dir: str, purpose: str, home: str | None = None):
        self.spark = spark
        self.tables_dir = tables_dir
        self.work = new_work_dir(spark, purpose)
        self.channel_pages, self.playlist_pages, self.video_pages, self.thread_pages = _raw(
            spark, tables_dir)
        self.outcomes = _written(spark, H.harvest_outcomes(
            self.channel_pages, self.playlist_pages, self.video_pages, self.thread_pages, content=True),
            f"{self.work}/harvest_outcomes")
        self.current = _written(spark, H.current_harvests(self.outcomes),
                                f"{self.work}/current_harvests")
        self.home = ChannelHome.opened(spark, home or self.work, tables_dir)
        self.store = self.home.store()

    def documents(self, harvests: DataFrame) -> DataFrame:
        """Documents of the given harvests, one harvest for each channel."""
        return self.dated_documents(harvests).drop("harvested_at")

    def dated_documents(self, harvests: DataFrame) -> DataFrame:
        """Documents of any accepted harvests, each with its time."""
        return H.harvest_documents(harvests, self.channel_pages, self.video_pages, self.thread_pages)

    def load(self, harvests: DataFrame, strict: bool = False) -> None:
        """Put the documents of these harvests into the store, for those of their channels.

        Harvests that are stored already, with all their pages, are passed over.
        """
        changed = _written(self.spark, self.home.changed_since_load(harvests), f"{self.work}/to_load")
        judged = {"harvest_outcomes": self.outcomes, REJECTED: self.outcomes.where("not accepted")}
        if changed.isEmpty():
            self.home.publish_beside(judged)
        else:
            self.home.change(self.documents(changed), changed, changed, strict, judged)


def assemble_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of every channel's current accepted harvest, in the store's layout.

    The judged harvests are written once and read back, so the three entry
    kinds do not each re-judge every page.
    """
    run = HarvestRun(spark, tables_dir, "assemble_snapshots")
    return run.documents(run.current)


def harvest_documents_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the document of every accepted harvest, to audit what each would have stored.

    Returns each document's entries, its different ids, and whether it is its
    channel's newest, the one that reaches the store.
    """
    run = HarvestRun(spark, tables_dir, "harvest_documents_all")
    accepted = run.outcomes.where("accepted")
    docs = _written(spark, H.harvest_documents(accepted, run.channel_pages, run.video_pages,
                                               run.thread_pages), f"{run.work}/documents")
    sizes = docs.groupBy(*H.HARVEST).agg(
        F.sum(F.size("videos_details")).cast("bigint").alias("n_videos"),
        F.sum(F.size("comment_details")).cast("bigint").alias("n_comments"))

    def different(ids: str, name: str) -> DataFrame:
        return (docs.select(*H.HARVEST, F.explode(ids).alias("id")).groupBy(*H.HARVEST)
                .agg(F.countDistinct("id").alias(name)))

    newest = run.current.select(*H.HARVEST, F.lit(True).alias("newest"))
    zero = F.lit(0).cast("bigint")
    return (sizes.join(different("videos_details.Video_Id", "v"), H.HARVEST, "left")
            .join(different("comment_details.Comment_ID", "c"), H.HARVEST, "left")
            .join(newest, H.HARVEST, "left")
            .select(*H.HARVEST, "n_videos", F.coalesce("v", zero).alias("distinct_videos"),
                    "n_comments", F.coalesce("c", zero).alias("distinct_comments"),
                    F.coalesce("newest", F.lit(False)).alias("is_newest")))


# ---------------------------------------------------------------- store maintenance

def harvest_new_channels(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """Insert documents of channels harvested but not yet stored; report each one."""
    run = HarvestRun(spark, tables_dir, "harvest_new_channels", home)
    run.load(run.current.join(run.store, "channel_id", "left_anti"))
    return S.harvest_new_report(run.channel_pages, run.current, run.store)


def refresh_known_channels(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """Replace every stored channel that has a current harvest; never insert."""
    run = HarvestRun(spark, tables_dir, "refresh_known_channels", home)
    run.load(run.current.join(run.store, "channel_id", "left_semi"))
    return S.refresh_report(run.current, run.store)


def upsert_channel_store(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """Replace stored channels with a current harvest, add new ones, keep the rest."""
    run = HarvestRun(spark, tables_dir, "upsert_channel_store", home)
    run.load(run.current)
    return S.upsert_report(run.current, run.store)


def monthly_store_runs(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """Load the harvests month by month into one lasting store, rebuilding its warehouse each time.

    Each month's newest accepted harvest of a channel replaces its document. One
    row per month: harvests rejected, channels inserted and refreshed, the
    store's size afterwards, and whether the warehouse could be published.
    """
    run = HarvestRun(spark, tables_dir, "monthly_store_runs", home)
    judged = _written(spark, H.reject_repeated_videos(run.outcomes, run.video_pages).withColumn(
        "run_month", F.trunc("harvested_at", "month")), f"{run.work}/judged")
    newest = _written(spark, H.current_harvests(judged, "run_month"), f"{run.work}/newest")
    # The pages are read once for all months.
    month = F.trunc("harvested_at", "month")
    run.dated_documents(newest).withColumn("run_month", month).write.partitionBy("run_month").parquet(
        f"{run.work}/documents")
    docs = spark.read.schema(f"{schemas.CHANNEL_DOCS}, harvested_at TIMESTAMP, run_month DATE").parquet(
        f"{run.work}/documents")
    rows = []
    for (run_month,) in judged.select("run_month").distinct().orderBy("run_month").collect():
        of_month, harvests = (some.where(F.col("run_month") == run_month) for some in (judged, newest))
        before = run.home.store().select("channel_id").distinct().withColumn("known", F.lit(True))
        moved = harvests.join(before, "channel_id", "left").agg(
            F.count_if(F.col("known").isNull()), F.count("known")).first()
        changed = run.home.changed_since_load(harvests.drop("run_month"))
        fresh = docs.where(F.col("run_month") == run_month).join(changed, H.HARVEST, "left_semi")
        published = run.home.change(fresh, changed, changed, strict=False, beside={
            "harvest_outcomes": of_month, REJECTED: of_month.where("not accepted")})
        if not run.home.has_warehouse():
            try:
                run.home.rebuild_warehouse()
            except KeyViolation:
                published = False
        size = S.stored_channels(run.home.store()).agg(
            F.count("*"), F.coalesce(F.sum("n_videos"), F.lit(0)),
            F.coalesce(F.sum("n_comments"), F.lit(0))).first()
        rows.append((run_month, of_month.where("not accepted").count(), *moved, *size, published))
    return spark.createDataFrame(
        rows, "run_month date, rejected bigint, inserted bigint, refreshed bigint, "
              "channels bigint, videos bigint, comments bigint, published boolean")


def split_known_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.split_known_channels(read_table(spark, tables_dir, "channel_requests"),
                                  read_table(spark, tables_dir, "channel_docs"))


def delete_snapshots(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """Drop every row of channels matching a delete request by name; report unmatched names."""
    names = S.delete_names(read_table(spark, tables_dir, "channel_requests"))
    work = new_work_dir(spark, "delete_snapshots")
    place = ChannelHome.opened(spark, home or work, tables_dir)
    store = place.store()
    matches = _written(spark, S.matched_documents(names, store), f"{work}/matches")
    place.change(store.limit(0), matches, strict=False)
    return S.delete_snapshots_report(names, matches)


def refresh_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a refresh would change per video of channels both stored and harvested."""
    pages = _raw(spark, tables_dir)
    current = H.current_harvests(H.harvest_outcomes(*pages))
    items = (pages[2].join(current.select(*H.HARVEST), H.HARVEST, "left_semi")
             .select("channel_id", F.explode("items").alias("item"))
             .select("channel_id", F.col("item")["id"].alias("video_id"),
                     counter(F.col("item")["statistics"]["viewCount"]).alias("views")))
    return S.refresh_changes(read_table(spark, tables_dir, "channel_docs"), current, items)


def apply_channel_requests(spark: SparkSession, tables_dir: str, home: str | None = None) -> DataFrame:
    """Carry out the request log in order on the store and the warehouse.

    An add loads the channel's newest accepted harvest; harvests that list a
    video twice are rejected. A delete removes the channels that have the name
    at that moment. Returns what each request did. The keys are checked before
    anything is written.
    """
    run = HarvestRun(spark, tables_dir, "apply_channel_requests", home)
    requests = read_table(spark, tables_dir, "channel_requests")
    judged = _written(spark, H.reject_repeated_videos(run.outcomes, run.video_pages),
                      f"{run.work}/judged")
    wanted = H.current_harvests(judged).join(
        requests.filter(F.col("action") == "add"), "channel_id", "left_semi")
    loaded = _written(spark, run.documents(wanted), f"{run.work}/loaded")
    steps = _written(spark, S.request_steps(
        requests, S.names_in_documents(run.store), S.names_in_documents(loaded), run.store, loaded),
        f"{run.work}/steps")
    changed = _written(spark, steps.groupBy("channel_id").agg(
        F.max_by("after", "at").alias("state"), F.max("acts").alias("acts")).where("acts"),
        f"{run.work}/changed")
    fresh = loaded.join(changed.where("state = 'fresh'"), "channel_id", "left_semi")
    run.home.change_all(fresh, changed, harvests=wanted.join(fresh, "channel_id", "left_semi"), beside={
        "harvest_outcomes": judged, REJECTED: judged.where("not accepted")})
    return S.request_outcomes(requests, steps, judged)
