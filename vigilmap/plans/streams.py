"""Queries backed by the streaming jobs and the resumable batch refresh.

Each job keeps its tables and progress under the shared work folder, in a
place derived from the input folder, so calling the query again resumes the
same job: files already read are skipped and finished stages are not redone.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vigilmap.operators import cleaning, rejects, reports, scoring, zones
from vigilmap.operators import network as net
from vigilmap.sources.published import PublishedFolders
from vigilmap.sources.sinks import write_partitioned
from vigilmap.sources.tables import RAW_COLUMNS, RawTables
from vigilmap.session import work_root
from vigilmap.streaming import incidents as live


def job_folder(spark: SparkSession, job: str, folder: str) -> str:
    """Stable folder of one job over one input folder."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:16]
    return f"{work_root(spark)}/jobs/{job}-{tag}"


def input_files(spark: SparkSession, folder: str, tables: Iterable[str]) -> dict[str, list[int]]:
    """Path, size and time of change of every file of some tables."""
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    found = {}
    for table in tables:
        top = fs_path(f"{folder.rstrip('/')}/{table}.parquet")
        fs = top.getFileSystem(conf)
        if fs.exists(top):
            files = fs.listFiles(top, True)
            while files.hasNext():
                f = files.next()
                found[f.getPath().toString()] = [f.getLen(), f.getModificationTime()]
    return found


def refresh_folder(spark: SparkSession, job: str, folder: str, tables: Iterable[str] = RAW_COLUMNS) -> str:
    """Folder of one job over the present files of an input folder: a file
    added, replaced or changed since gives a new one, so no stage is stale."""
    state = hashlib.sha1(repr(sorted(input_files(spark, folder, tables).items())).encode()).hexdigest()[:16]
    return f"{job_folder(spark, job, folder)}/{state}"


def stream_folder(spark: SparkSession, job: str, folder: str, table: str) -> str:
    """Folder of a job that follows the files of a table.

    Files added since the last run are taken in where it left off.  A stream
    never reads a file twice, so once a known file has changed or gone, the job
    starts afresh in a new folder."""
    base, present = job_folder(spark, job, folder), input_files(spark, folder, [table])
    folders, lists, last = PublishedFolders(spark, base), 0, {"run": 0, "files": {}}
    while (text := folders.read_text(f"{base}/files-{lists}.json")) is not None:
        last, lists = json.loads(text), lists + 1
    run = last["run"] + any(present.get(path) != state for path, state in last["files"].items())
    if present != last["files"]:
        folders.write_text(f"{base}/files-{lists}.json", json.dumps({"run": run, "files": present}))
    return f"{base}/run-{run}"


def incident_stream_zone_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Zone-month incident counts kept up to date as incident files stream in."""
    base = stream_folder(spark, "zone-month-counts", folder, "street_crimes")
    raw = RawTables(spark, folder)
    live.run_zone_counts(spark, f"{folder.rstrip('/')}/street_crimes.parquet", raw.city_profile,
                         f"{base}/counts", f"{base}/progress")
    return live.current_zone_counts(spark, f"{base}/counts")


def incremental_incident_merge(spark: SparkSession, folder: str) -> DataFrame:
    """The clean incident table built by merging incident files batch by batch."""
    base = stream_folder(spark, "clean-incident-merge", folder, "street_crimes")
    raw = RawTables(spark, folder)
    live.run_incident_merge(spark, f"{folder.rstrip('/')}/street_crimes.parquet",
                            raw.city_profile, f"{base}/clean", f"{base}/quarantine",
                            f"{base}/progress")
    return live.merged_table(spark, f"{base}/clean")


# ------------------------------------------------------------------ resumable refresh

# Stages of the city ranking refresh, in order.
REFRESH_STAGES = ["clean_incidents", "clean_area_totals", "clean_pois", "incident_nearest_poi",
                  "zone_month_features", "score_detail", "city_risk_ranking"]


class StageStore:
    """Stage tables written once each, published behind a completion marker
    (see :mod:`vigilmap.sources.published`): a finished stage always reads a
    complete table, and a stage stopped mid-write is redone."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.folders = PublishedFolders(spark, base)

    def done(self, stage: str) -> bool:
        return self.folders.lookup(stage) is not None

    def read(self, stage: str) -> DataFrame:
        path = self.folders.lookup(stage)
        # The schema is stored with the table, so an empty stage reads too.
        text = self.folders.read_text(f"{path}/_schema.json")
        if text is None:
            return self.spark.read.parquet(path)
        return self.spark.read.schema(T.StructType.fromJson(json.loads(text))).parquet(path)

    def write(self, stage: str, df: DataFrame) -> DataFrame:
        def write_stage(path: str) -> None:
            if "city" in df.columns:
                write_partitioned(df, path, "city", mode="errorifexists")
            else:
                df.write.parquet(path)
            cols = [c for c in df.columns if c != "city"] + (["city"] if "city" in df.columns
                                                             else [])
            self.folders.write_text(f"{path}/_schema.json", df.select(*cols).schema.json())
        self.folders.publish(stage, write_stage)
        return self.read(stage)


def refresh_city_ranking(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """Runs the batch from raw tables to the city ranking, stage by stage,
    skipping stages already finished by an earlier (possibly stopped) run.
    Scoring does not start while any lookup rule is broken."""
    raw = RawTables(spark, folder)
    store = StageStore(spark, base)
    cities = raw.city_profile

    def stage(name, build):
        return store.read(name) if store.done(name) else store.write(name, build())

    inc = stage("clean_incidents", lambda: cleaning.clean_incidents(raw.street_crimes, cities))
    tot = stage("clean_area_totals",
                lambda: cleaning.clean_area_totals(raw.area_crime_totals, cities))
    pois = stage("clean_pois", lambda: cleaning.clean_pois(raw.poi_features, cities))
    near = stage("incident_nearest_poi", lambda: zones.nearest_poi_distance(inc, pois))
    zm = stage("zone_month_features", lambda: zones.zone_month_features(near))
    if not store.done("score_detail"):
        reports.assert_lookups_valid(cities, raw.footfall, raw.severity_weights)
    detail = stage("score_detail", lambda: scoring.score_rows(
        zm, tot, cities, raw.severity_weights, raw.footfall))
    ranking = stage("city_risk_ranking", lambda: scoring.city_ranking(detail))
    return ranking.orderBy("rank")


def city_ranking_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """The published city ranking from a resumable, stage-by-stage batch run."""
    out = refresh_city_ranking(spark, folder, refresh_folder(spark, "ranking-refresh", folder))
    cols = ["rank", "city", "total_crime_count", "weighted_avg_severity", "inverse_footfall",
            "norm_crime_frequency", "norm_severity", "norm_inverse_footfall", "city_level_tvs",
            "score_band"]
    return out.select(*[F.col(c) for c in cols])


# Stages of the walking-network refresh, in order.
NETWORK_STAGES = ["network_nodes", "network_edges", "network_dropped_edges", "clipped_nodes",
                  "node_risk", "network_risk"]


def refresh_network(spark: SparkSession, folder: str, base: str) -> DataFrame:
    """Builds the risk-annotated walking network stage by stage, resuming
    after a stop: validated nodes and edges, the edges dropped for unknown
    ends, the nodes inside each city's box, node risk and edge risk with the
    risk-weighted cost.  Every table is written partitioned by city.  Returns
    one row per stage with its row count."""
    raw = RawTables(spark, folder)
    store = StageStore(spark, base)

    def stage(name, build):
        return store.read(name) if store.done(name) else store.write(name, build())

    stage("network_nodes", lambda: net.node_table(raw.street_nodes))
    edges = stage("network_edges", lambda: net.ingest_edges(raw.street_nodes, raw.street_edges))
    stage("network_dropped_edges", lambda: net.dropped_edges(raw.street_nodes, raw.street_edges))
    stage("clipped_nodes", lambda: net.clip_nodes(raw.street_nodes, raw.city_profile))
    ranking_base = f"{base}/ranking"
    detail_store = StageStore(spark, ranking_base)
    if not detail_store.done("score_detail"):
        refresh_city_ranking(spark, folder, ranking_base)
    detail = detail_store.read("score_detail")
    incidents = detail_store.read("clean_incidents")
    risk = stage("node_risk", lambda: net.node_risk(
        raw.street_nodes, net.zone_risk(zones.zone_centres(incidents), detail)))
    stage("network_risk", lambda: net.network_risk(edges, risk))
    rows = [(name, store.read(name).count()) for name in NETWORK_STAGES]
    return spark.createDataFrame(rows, "stage string, row_count long")


def network_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the published walking-network stage tables."""
    return refresh_network(spark, folder, refresh_folder(spark, "network-refresh", folder))


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every incident, POI and street edge that cleaning rejects, and why.

    The rejected rows of each feed are written with all their columns, and so
    is a table of the rows left before and after every rule (``rule_counts``)."""
    raw = RawTables(spark, folder)
    store = StageStore(spark, refresh_folder(spark, "rejected-records", folder))

    def stage(name, build):
        return store.read(name) if store.done(name) else store.write(name, build())

    found = rejects.rejection_list(
        stage("incidents", lambda: rejects.rejected_incidents(raw.street_crimes, raw.city_profile)),
        stage("pois", lambda: rejects.rejected_pois(raw.poi_features, raw.city_profile)),
        stage("edges", lambda: rejects.rejected_edges(raw.street_nodes, raw.street_edges)))
    stage("rule_counts", lambda: rejects.rule_counts(found, {
        "incidents": raw.street_crimes.count(), "pois": raw.poi_features.count(),
        "edges": raw.street_edges.count()}))
    return found
