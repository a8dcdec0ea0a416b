"""Load jobs over raw files written from the edge fixture: load modes, checks and their laws."""

from __future__ import annotations

import datetime as dt
import json
import os
import random

import pytest
from pyspark.sql import functions as F

from cadence.operators.quality import Check, DataQualityError
from cadence.operators.sinks import TableStore
from cadence.plans import activity, gated, jobs, lake, warehouse
from tests.fixture import JSON_PATHS, log_file_of, log_records, logs_frame, songs_frame, write_files


def _rows(df, drop=()):
    return sorted((tuple(r) for r in df.drop(*drop).collect()), key=repr)


def _append_log_line(root: str, rec: dict) -> None:
    path = os.path.join(root, log_file_of(rec["ts"]))
    with open(path, "a", encoding="utf-8") as fh:
        fh.write(json.dumps({k: v for k, v in rec.items() if v is not None}) + "\n")


def test_warehouse_load_appends_and_continues_ids(spark, workdir):
    logs, songs = write_files(f"{workdir}/raw")
    store = TableStore(spark, f"{workdir}/wh")
    first = jobs.warehouse_load(spark, logs, songs, JSON_PATHS, store)
    assert first.count() == 4 and first.select("songplay_id").distinct().count() == 4
    top = first.agg(F.max("songplay_id")).first()[0]
    second = jobs.warehouse_load(spark, logs, songs, JSON_PATHS, store)
    assert second.count() == 8
    new_ids = second.where(F.col("songplay_id") > top).count()
    assert new_ids == 4 and second.select("songplay_id").distinct().count() == 8
    for name, schema, once in [("users", warehouse.USERS_SCHEMA, 4), ("songs", warehouse.SONGS_SCHEMA, 3),
                               ("artists", warehouse.ARTISTS_SCHEMA, 4), ("time", warehouse.TIME_SCHEMA, 6)]:
        assert store.read(name, schema).count() == 2 * once


def test_warehouse_load_rejects_null_user_before_writing_fact(spark, workdir):
    logs, songs = write_files(f"{workdir}/raw")
    # A logged-out line that still matches a song gives a fact row without a user.
    rec = dict(log_records()[4], song="Alpha", artist="Ann", length=310.0, ts=1546221600001)
    _append_log_line(f"{workdir}/raw", rec)
    store = TableStore(spark, f"{workdir}/wh")
    with pytest.raises(DataQualityError, match="songplays"):
        jobs.warehouse_load(spark, logs, songs, JSON_PATHS, store)
    assert store.read("songplays", warehouse.SONGPLAYS_SCHEMA).count() == 0


def test_gated_load_stops_at_null_song_id(spark, workdir):
    logs, songs = write_files(f"{workdir}/raw")
    store = TableStore(spark, f"{workdir}/gated")
    with pytest.raises(DataQualityError, match="songs"):
        jobs.gated_load(spark, logs, songs, JSON_PATHS, store)
    assert store.read("songplays", gated.SONGPLAYS_SCHEMA).count() == 5
    assert store.read("users", gated.USERS_SCHEMA).count() == 3
    for name in ("songs", "artists", "time"):
        assert store.read(name, jobs.GATED_SCHEMAS[name]).count() == 0


def test_gated_load_passes_and_rerun_appends(spark, workdir):
    logs, songs = write_files(f"{workdir}/raw")
    # Without the record lacking a song id every check passes.
    for root, _, files in os.walk(f"{workdir}/raw/song_data"):
        for f in files:
            path = os.path.join(root, f)
            if '"song_id"' not in open(path, encoding="utf-8").read():
                os.remove(path)
    store = TableStore(spark, f"{workdir}/gated")
    fact = jobs.gated_load(spark, logs, songs, JSON_PATHS, store)
    assert fact.count() == 5
    counts = {n: store.read(n, s).count() for n, s in jobs.GATED_SCHEMAS.items()}
    assert counts == {"songplays": 5, "users": 3, "songs": 3, "artists": 3, "time": 5}
    again = jobs.gated_load(spark, logs, songs, JSON_PATHS, store,
                            [Check(1, "SELECT COUNT(*) FROM songplays", "eq", 10)])
    assert again.count() == 10
    with pytest.raises(DataQualityError, match="check 2: failed"):
        jobs.gated_load(spark, logs, songs, JSON_PATHS, TableStore(spark, f"{workdir}/other"),
                        [Check(2, "SELECT COUNT(*) FROM users", "gt", 3)])
    assert store.read("users", gated.USERS_SCHEMA).count() == 6


def test_gated_load_refuses_wide_text_and_changes_nothing(spark, workdir):
    logs, songs = write_files(f"{workdir}/raw")
    # A made-up user agent of 300 bytes.
    _append_log_line(f"{workdir}/raw", dict(log_records()[0], ts=1541903700000, userAgent="é" * 150))
    store = TableStore(spark, f"{workdir}/gated")
    with pytest.raises(jobs.StagingError, match=r"staging_events\.useragent"):
        jobs.gated_load(spark, logs, songs, JSON_PATHS, store)
    for name in ("staging_events", "staging_songs", "songplays"):
        assert not os.path.exists(store.path(name))


def test_dimension_append_reload_and_failed_reload(spark, workdir):
    events = gated.staging_events(logs_frame(spark), JSON_PATHS)
    rows = gated.users(events)
    store = TableStore(spark, f"{workdir}/dims")
    jobs.load_dimension(store, "users", rows)
    assert jobs.load_dimension(store, "users", rows).count() == 6
    assert jobs.load_dimension(store, "users", rows, append=False).count() == 3
    assert jobs.load_dimension(store, "users", rows, append=False).count() == 3
    broken = rows.withColumn("level", F.when(F.col("userid") == 2, F.raise_error(F.lit("source failed")))
                             .otherwise(F.col("level")))
    with pytest.raises(Exception, match="source failed"):
        jobs.load_dimension(store, "users", broken, append=False)
    assert _rows(store.read("users", gated.USERS_SCHEMA)) == _rows(rows)
    empty = rows.limit(0)
    assert jobs.load_dimension(store, "users", empty).count() == 3
    with pytest.raises(DataQualityError):
        jobs.load_dimension(TableStore(spark, f"{workdir}/none"), "users", empty)


def test_period_backfill_replaces_only_its_day(spark, workdir):
    write_files(f"{workdir}/raw")
    root = f"{workdir}/raw/log_data"
    staged = gated.staging_songs(songs_frame(spark))
    store = TableStore(spark, f"{workdir}/fact")
    days = [dt.date(2018, 11, 11), dt.date(2018, 12, 31), dt.date(2018, 12, 25)]
    for d in days:
        jobs.period_backfill(spark, [jobs.day_files(root, d)], staged, JSON_PATHS, store)
    full = store.read("songplays", gated.SONGPLAYS_SCHEMA + ", load_date date")
    full_rows = _rows(full)
    batch = gated.songplays(gated.staging_events(logs_frame(spark), JSON_PATHS), staged)
    assert _rows(full, ["load_date"]) == _rows(batch)
    assert full.where(F.col("load_date") == dt.date(2018, 12, 25)).count() == 0
    other = _rows(full.where(F.col("load_date") != dt.date(2018, 11, 11)))
    mtimes = {p: os.path.getmtime(os.path.join(r, p)) for r, _, fs in os.walk(store.path("songplays"))
              for p in fs if "2018-12-31" in r}
    again = jobs.period_backfill(spark, [jobs.day_files(root, days[0])], staged, JSON_PATHS, store)
    assert _rows(again) == full_rows
    assert _rows(again.where(F.col("load_date") != dt.date(2018, 11, 11))) == other
    assert mtimes == {p: os.path.getmtime(os.path.join(r, p)) for r, _, fs in os.walk(store.path("songplays"))
                      for p in fs if "2018-12-31" in r}


def test_backfill_under_a_dated_folder_and_of_a_day_that_lost_its_plays(spark, workdir):
    write_files(f"{workdir}/export-2024-05-01")
    root = f"{workdir}/export-2024-05-01/log_data"
    staged, store = gated.staging_songs(songs_frame(spark)), TableStore(spark, f"{workdir}/fact")
    days = [dt.date(2018, 11, 11), dt.date(2018, 12, 31)]
    loaded = jobs.period_backfill(spark, [jobs.day_files(root, d) for d in days], staged, JSON_PATHS, store)
    slices = {r.load_date: r["count"] for r in loaded.groupBy("load_date").count().collect()}
    assert set(slices) == set(days)
    again = jobs.period_backfill(spark, f"{root}/none/*.json", staged, JSON_PATHS, store, days=days[:1])
    assert {r.load_date: r["count"] for r in again.groupBy("load_date").count().collect()} == {days[1]: slices[days[1]]}


def test_landed_windows_partition_the_files(spark, workdir):
    logs = logs_frame(spark)
    files = sorted({r.log_file for r in logs.select("log_file").collect()})
    base = dt.datetime(2019, 1, 1, tzinfo=dt.timezone.utc)
    landed = [(f, base + dt.timedelta(hours=i)) for i, f in enumerate(files)] + [(files[0], base)]
    manifest = spark.createDataFrame(landed, "file_path string, landed_at timestamp")
    staged = gated.staging_songs(songs_frame(spark))
    store = TableStore(spark, f"{workdir}/landed")
    cuts = [dt.datetime(2018, 12, 31), dt.datetime(2019, 1, 1, 1), dt.datetime(2019, 1, 2)]
    parts = [jobs.landed_files_load(spark, manifest, logs, staged, JSON_PATHS, a, b, store)
             for a, b in zip(cuts, cuts[1:])]
    assert sum(p.count() for p in parts) == 5
    stored = store.read("songplays", gated.SONGPLAYS_SCHEMA + ", log_file string")
    batch = gated.songplays(gated.staging_events(logs, JSON_PATHS), staged)
    assert _rows(stored, ["log_file"]) == _rows(batch)
    nothing = jobs.landed_files_load(spark, manifest, logs, staged, JSON_PATHS,
                                     dt.datetime(2020, 1, 1), dt.datetime(2020, 2, 1), store)
    assert nothing.count() == 0


def test_users_merge_is_order_free(spark, workdir, odd):
    from cadence.sources.tables import read_table
    logs = read_table(spark, odd, "play_logs")
    whole = activity.latest_profiles(logs)
    month = F.regexp_extract("log_file", r"(\d{4}-\d{2})-\d{2}", 1)
    batches = sorted(r.m for r in logs.select(month.alias("m")).distinct().collect())
    order = batches + batches[:2]
    random.Random(7).shuffle(order)
    store = TableStore(spark, f"{workdir}/users")
    for m in order:
        merged = jobs.merge_latest_users(store, logs.where(month == m))
    assert _rows(merged) == _rows(whole)
    assert merged.count() == merged.select("user_id").distinct().count()


def test_lake_loads_replace_and_keep_types(spark, workdir):
    logs, songs = write_files(f"{workdir}/raw")
    out = TableStore(spark, f"{workdir}/lake")
    first = _rows(jobs.lake_song_load(spark, songs, out))
    assert _rows(jobs.lake_song_load(spark, songs, out)) == first and len(first) == 5
    fact = jobs.lake_log_load(spark, logs, songs, out)
    assert fact.count() == 6
    assert jobs.lake_log_load(spark, logs, songs, out).count() == 6
    tables = jobs.lake_tables(out)
    assert tables["users"].count() == 3 and tables["time"].count() == 4
    assert dict(tables["songs"].dtypes)["artist_id"] == "string"
    plan = tables["songplays"].where(F.col("year") == 2018)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan or "PartitionFilters: [(year" in plan
    sample = lake.plays_by_hour_gender(tables["songplays"], tables["users"], tables["time"])
    assert sum(r["count"] for r in sample.collect()) == 10


def test_reset_creates_empty_tables_and_sql_loads(spark, workdir):
    store = TableStore(spark, f"{workdir}/reset")
    jobs.reset_gated(store, JSON_PATHS)
    jobs.reset_warehouse(TableStore(spark, f"{workdir}/reset-wh"))
    for name, schema in jobs.gated_schemas(JSON_PATHS).items():
        assert store.read(name, schema).count() == 0
    gated.users(gated.staging_events(logs_frame(spark), JSON_PATHS)).createOrReplaceTempView("new_users")
    loaded = jobs.load_dimension(store, "users", "SELECT * FROM new_users WHERE userid IS NOT NULL")
    assert loaded.count() == 3
    views = store.register({"users": gated.USERS_SCHEMA})
    assert spark.sql("SELECT COUNT(*) FROM users").first()[0] == views["users"].count()


def test_partitioned_writes_split_large_values_over_tasks(spark, workdir):
    store = TableStore(spark, f"{workdir}/spread")
    df = spark.range(40000, numPartitions=8).select((F.col("id") % 2).alias("month"), F.col("id"))
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "16k")
    try:
        store.overwrite("t", df, partition_by=["month"], sort_by=["id"])
    finally:
        spark.conf.set(size, before)
    for month in (0, 1):
        part = os.path.join(store.path("t"), f"month={month}")
        files = [f for f in os.listdir(part) if f.endswith(".parquet")]
        assert len(files) > 1
    back = store.read("t", "id bigint, month bigint")
    assert back.count() == 40000 and back.select("id").distinct().count() == 40000


def test_ids_given_while_writing_are_unique(spark, workdir):
    store = TableStore(spark, f"{workdir}/numbered")
    df = spark.range(5000, numPartitions=8).select(
        F.lit(0).cast("long").alias("key"), "id", (F.col("id") % 3).alias("month"))
    store.overwrite("t", df, partition_by=["month"], number="key")
    back = store.read("t", "key bigint, id bigint, month bigint")
    assert back.select("key").distinct().count() == back.select("id").distinct().count() == 5000


def test_backfill_of_a_day_whose_files_are_gone_empties_only_that_day(spark, workdir):
    write_files(f"{workdir}/raw")
    root, store = f"{workdir}/raw/log_data", TableStore(spark, f"{workdir}/fact")
    staged = gated.staging_songs(songs_frame(spark))
    days = [dt.date(2018, 11, 11), dt.date(2018, 12, 31)]
    paths = [jobs.day_files(root, d) for d in days]
    before = jobs.period_backfill(spark, paths, staged, JSON_PATHS, store, days=days)
    kept = _rows(before.where(F.col("load_date") == days[1]))
    assert kept and before.where(F.col("load_date") == days[0]).count()
    missing = [jobs.day_files(f"{workdir}/nowhere", days[0]), paths[1]]
    after = jobs.period_backfill(spark, missing, staged, JSON_PATHS, store, days=days)
    assert _rows(after) == kept


def test_small_partition_folders_are_spread_over_all_write_tasks(spark, workdir):
    store = TableStore(spark, workdir)
    rows = spark.range(400).selectExpr("id % 40 as artist", "id")
    store.overwrite("songs", rows, ["artist"], ["id"], tasks=8)
    tasks = {name.split("-")[1] for _, _, names in os.walk(store.path("songs")) for name in names if name.startswith("part-")}
    assert len(tasks) == 8 and store.read("songs", "artist bigint, id bigint").count() == 400


def test_a_reload_that_breaks_off_between_its_moves_loses_no_row(spark, workdir):
    store = TableStore(spark, workdir)
    store.append("users", spark.range(3))
    store.reload("users", spark.range(5), "id bigint")
    # The old rows were moved aside and the process was lost before the new ones took their place.
    os.rename(store.path("users"), f"{workdir}/_staging/users-0123456789ab-replaced")
    assert store.read("users", "id bigint").count() == 5
    store.append("users", spark.range(2))
    assert store.read("users", "id bigint").count() == 7
    store.reload("users", spark.range(1), "id bigint")
    assert store.read("users", "id bigint").count() == 1
