"""Streaming jobs give the batch answer whatever the batching, and resume."""

from __future__ import annotations

import os
import shutil
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from vigilmap.operators import cleaning, zones
from vigilmap.plans import scores, streams
from vigilmap.sources.tables import RawTables
from vigilmap.streaming import incidents as live


def split_into_files(spark, folder: str, parts: int) -> str:
    """Copies the incident table into ``parts`` files ordered by ingested_at."""
    out = tempfile.mkdtemp(prefix="crimes-") + "/street_crimes"
    raw = RawTables(spark, folder).street_crimes
    (raw.repartitionByRange(parts, "ingested_at").sortWithinPartitions("ingested_at")
     .write.parquet(out))
    return out


def rows_of(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_merge_equals_clean_distinct_rows_for_any_batching(spark, small_folder):
    raw = RawTables(spark, small_folder)
    cities = raw.city_profile
    expected = cleaning.clean_incidents(raw.street_crimes.dropDuplicates(), cities)
    cols = cleaning.CLEAN_INCIDENT_COLUMNS
    want = rows_of(expected, cols)
    for parts, per_trigger in ((1, None), (5, 2)):
        src = split_into_files(spark, small_folder, parts)
        work = tempfile.mkdtemp(prefix="merge-")
        live.run_incident_merge(spark, src, cities, f"{work}/clean", f"{work}/q",
                                f"{work}/progress", max_files_per_trigger=per_trigger)
        got = live.merged_table(spark, f"{work}/clean")
        assert rows_of(got, cols) == want
        # A restart from the saved progress reads nothing twice.
        live.run_incident_merge(spark, src, cities, f"{work}/clean", f"{work}/q",
                                f"{work}/progress", max_files_per_trigger=per_trigger)
        assert live.merged_table(spark, f"{work}/clean").count() == len(want)


def test_zone_counts_equal_batch_counts_and_survive_restart(spark, small_folder):
    raw = RawTables(spark, small_folder)
    clean = cleaning.clean_incidents(raw.street_crimes, raw.city_profile)
    want = zones.zone_month_counts(clean).toPandas()
    src = split_into_files(spark, small_folder, 4)
    work = tempfile.mkdtemp(prefix="counts-")
    live.run_zone_counts(spark, src, raw.city_profile, f"{work}/t", f"{work}/p",
                         max_files_per_trigger=1)
    live.run_zone_counts(spark, src, raw.city_profile, f"{work}/t", f"{work}/p",
                         max_files_per_trigger=1)
    got = live.current_zone_counts(spark, f"{work}/t").toPandas()
    key = ["city", "zone_code", "year", "month_number"]
    merged = want.merge(got, on=key, how="outer", suffixes=("_want", "_got"))
    assert len(merged) == len(want) == len(got)
    assert (merged["crime_count_want"] == merged["crime_count_got"]).all()
    latest = clean.groupBy(*key).agg(F.max("ingested_at").alias("m")).toPandas()
    check = got.merge(latest, on=key)
    assert (pd.to_datetime(check["last_ingested_at"]) == pd.to_datetime(check["m"])).all()


def test_refresh_resumes_and_matches_the_ranking(spark, small_folder):
    from vigilmap.plans import scores
    base = tempfile.mkdtemp(prefix="refresh-")
    first = streams.refresh_city_ranking(spark, small_folder, base)
    store = streams.StageStore(spark, base)
    assert all(store.done(s) for s in streams.REFRESH_STAGES)
    again = streams.refresh_city_ranking(spark, small_folder, base)
    direct = scores.city_risk_ranking(spark, small_folder)
    cols = direct.columns
    assert rows_of(first, cols) == rows_of(again, cols) == rows_of(direct, cols)


def test_network_refresh_publishes_every_stage_once(spark, small_folder):
    from vigilmap.plans import network
    base = tempfile.mkdtemp(prefix="net-")
    counts = {r["stage"]: r["row_count"]
              for r in streams.refresh_network(spark, small_folder, base).collect()}
    assert counts["network_risk"] == counts["network_edges"]
    assert counts["network_risk"] == network.network_risk(spark, small_folder).count()
    again = {r["stage"]: r["row_count"]
             for r in streams.refresh_network(spark, small_folder, base).collect()}
    assert again == counts


def test_merge_keeps_rows_that_differ_in_microseconds_and_survives_a_repeated_batch(spark, tiny_folder):
    raw = RawTables(spark, tiny_folder)
    clean = cleaning.clean_incidents(raw.street_crimes, raw.city_profile).select("crime_id")
    row = raw.street_crimes.join(clean.filter("crime_id is not null").limit(1), "crime_id").limit(1)
    at = F.timestamp_micros(F.lit(1_700_000_000_000_100))
    row = row.withColumn("ingested_at", at)
    later = row.withColumn("ingested_at", F.timestamp_micros(F.lit(1_700_000_000_000_600)))
    batch = row.unionByName(later).select(*raw.street_crimes.columns)
    work = tempfile.mkdtemp(prefix="merge-")
    for number in range(3):  # the second and third bring nothing new
        live.merge_batch(batch, number, raw.city_profile, f"{work}/clean", f"{work}/q")
    assert live.merged_table(spark, f"{work}/clean").count() == 2


def test_ranking_refresh_notices_changed_input(spark, tiny_folder):
    folder = tempfile.mkdtemp(prefix="tables-") + "/t"
    shutil.copytree(tiny_folder, folder)
    streams.city_ranking_refresh(spark, folder).collect()
    doubled = spark.read.parquet(f"{tiny_folder}/footfall.parquet").withColumn(
        "annual_overnight_trips_millions",
        F.col("annual_overnight_trips_millions") * F.when(F.col("city") == "ashmere", 9).otherwise(1))
    os.chmod(f"{folder}", 0o755)
    doubled.toPandas().to_parquet(f"{folder}/new.parquet")
    os.replace(f"{folder}/new.parquet", f"{folder}/footfall.parquet")
    want = scores.city_risk_ranking(spark, folder).select("rank", "city", "inverse_footfall").collect()
    got = streams.city_ranking_refresh(spark, folder).select("rank", "city", "inverse_footfall").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_streams_follow_added_files_and_start_afresh_after_changes(spark, small_folder, tmp_path):
    raw = RawTables(spark, small_folder)
    folder, files = str(tmp_path), split_into_files(spark, small_folder, 3)
    names = sorted(f for f in os.listdir(files) if f.endswith(".parquet"))
    raw.city_profile.write.parquet(f"{folder}/city_profile.parquet")
    os.mkdir(f"{folder}/street_crimes.parquet")
    add = lambda name: shutil.copy(f"{files}/{name}", f"{folder}/street_crimes.parquet/{name}")

    def check():
        clean = cleaning.clean_incidents(RawTables(spark, folder).street_crimes, raw.city_profile)
        counts = streams.incident_stream_zone_counts(spark, folder)
        assert counts.agg(F.sum("crime_count")).first()[0] == clean.count()
        merged = streams.incremental_incident_merge(spark, folder)
        assert merged.count() == cleaning.clean_incidents(RawTables(spark, folder).street_crimes.distinct(), raw.city_profile).count()
        return streams.stream_folder(spark, "zone-month-counts", folder, "street_crimes")

    add(names[0])
    first = check()
    add(names[1])
    assert check() == first
    (tmp_path / "street_crimes.parquet" / names[0]).unlink()
    add(names[2])
    assert check() != first
