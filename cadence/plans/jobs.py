"""End-to-end loads: raw files in, stored star tables out.

Each job is a plain function over a ``TableStore``; it stages the raw files,
builds the tables with the profile's builders, checks what must hold before a
table is written, and writes with the profile's load mode. Every job pins the
session to UTC first.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadence.operators import quality
from cadence.operators.conform import ddl, width_violations
from cadence.operators.materialize import materialize
from cadence.operators.sinks import TableStore, positional
from cadence.plans import activity, gated, lake, warehouse
from cadence.plans.audits import file_date
from cadence.session import use_utc
from cadence.sources.files import (
    landed_paths,
    pack_lines,
    prefix_glob,
    read_delimited,
    read_json,
    read_json_by_name,
    read_json_by_paths,
    read_prefix,
    render_period,
)
from cadence.sources.tables import LOG_SCHEMA, SONG_SCHEMA

# Keys of a raw song record.
SONG_KEYS = [f.split()[0] for f in SONG_SCHEMA.split(", ")]


class StagingError(ValueError):
    """Staged rows break a staging rule; nothing was written."""


def _append_checked(store: TableStore, name: str, rows: DataFrame, columns: Sequence[str]) -> None:
    """Append ``rows``, whose ``columns`` must not be NULL; a refused load adds nothing."""
    with quality.refused_nulls():
        store.append(name, quality.require_values(rows, name, columns))


# ---------------------------------------------------------------- warehouse


def warehouse_stage(spark: SparkSession, log_paths, song_paths, json_paths: Sequence[str],
                    store: TableStore) -> None:
    """Append raw log lines (by path mapping) and song files (by key name) to the staging tables.

    Cleansing happens on the way in: blanks become NULL, text is cut to its
    column's byte width, times are parsed, fractions rounded.
    """
    names = [f.name for f in warehouse.STAGING_EVENTS]
    lines = read_json_by_paths(spark, log_paths, json_paths, names)
    events = warehouse.staging_events(lines, [f"$['{n}']" for n in names])
    songs = read_json_by_name(spark, song_paths, SONG_KEYS, recursive=True)
    store.append("staging_events", events)
    store.append("staging_songs", warehouse.staging_songs(songs))


def warehouse_load(spark: SparkSession, log_paths, song_paths, json_paths: Sequence[str],
                   store: TableStore) -> DataFrame:
    """Stage with cleansing, then append the fact, users, songs, artists and time in that order.

    The fact's identity key continues above the stored maximum. NOT NULL columns
    are checked while a table is written, and a write that fails adds no rows; it
    stops the run and leaves earlier tables as written. A rerun over the same files appends
    every row again. Returns the stored fact.
    """
    use_utc(spark)
    warehouse_stage(spark, log_paths, song_paths, json_paths, store)
    events = store.read("staging_events", ddl(warehouse.STAGING_EVENTS))
    songs = store.read("staging_songs", ddl(warehouse.STAGING_SONGS))

    top = store.max_value("songplays", "songplay_id", warehouse.SONGPLAYS_SCHEMA)
    offset = 0 if top is None else int(top) + 1
    tables = [
        ("songplays", lambda: warehouse.new_songplays(events, songs, offset), warehouse.SONGPLAYS_SCHEMA),
        ("users", lambda: warehouse.users(events), warehouse.USERS_SCHEMA),
        ("songs", lambda: warehouse.songs(songs), warehouse.SONGS_SCHEMA),
        ("artists", lambda: warehouse.artists(songs), warehouse.ARTISTS_SCHEMA),
        ("time", lambda: warehouse.time(events), warehouse.TIME_SCHEMA),
    ]
    for name, build, schema in tables:
        _append_checked(store, name, positional(build(), schema), warehouse.NOT_NULL[name])
    return store.read("songplays", warehouse.SONGPLAYS_SCHEMA)


def warehouse_schemas() -> dict[str, str]:
    """The seven warehouse tables: two staging tables and the star schema."""
    return {
        "staging_events": ddl(warehouse.STAGING_EVENTS),
        "staging_songs": ddl(warehouse.STAGING_SONGS),
        "songplays": warehouse.SONGPLAYS_SCHEMA,
        "users": warehouse.USERS_SCHEMA,
        "songs": warehouse.SONGS_SCHEMA,
        "artists": warehouse.ARTISTS_SCHEMA,
        "time": warehouse.TIME_SCHEMA,
    }


def reset_warehouse(store: TableStore) -> None:
    """Drop the seven warehouse tables and create them empty."""
    store.reset(warehouse_schemas())


# ---------------------------------------------------------------- lake


def lake_song_load(spark: SparkSession, song_paths, out: TableStore) -> DataFrame:
    """Song files (schema inferred) to ``songs`` partitioned by year and artist, and ``artists``.

    Every file is opened once, and the files are parsed once into the shared checkpoint folder; both
    tables are written from that copy, the many small folders of ``songs`` by all tasks. Both writes replace what the tables held, so a
    rerun gives the same tables. Returns ``songs`` read back with its declared
    types.
    """
    use_utc(spark)
    raw = materialize(read_json(spark, pack_lines(spark, song_paths, recursive=True)))
    out.overwrite("songs_table.parquet", lake.songs(raw), partition_by=lake.SONGS_PARTITIONS,
                  sort_by=["song_id"], tasks=int(spark.conf.get("spark.sql.shuffle.partitions")))
    out.overwrite("artists_table.parquet", lake.artists(raw), sort_by=["artist_id"])
    return out.read("songs_table.parquet", lake.SONGS_SCHEMA)


def lake_log_load(spark: SparkSession, log_paths, song_paths, out: TableStore) -> DataFrame:
    """Log and song files (schemas inferred) to ``users``, ``time`` and ``songplays``.

    ``time`` and ``songplays`` are partitioned by year and month; every write
    replaces the table. Returns ``songplays`` read back.
    """
    use_utc(spark)
    logs = materialize(read_json(spark, log_paths))
    songs = materialize(read_json(spark, pack_lines(spark, song_paths, recursive=True)))
    out.overwrite("users_table.parquet", lake.users(logs), sort_by=["user_id"])
    out.overwrite("time_table.parquet", lake.time(logs), partition_by=lake.TIME_PARTITIONS,
                  sort_by=["start_time"])
    out.overwrite("songplays_table.parquet", lake.songplays(logs, songs),
                  partition_by=lake.SONGPLAYS_PARTITIONS, number="songplay_id")
    return out.read("songplays_table.parquet", lake.SONGPLAYS_SCHEMA)


LAKE_SCHEMAS = {
    "songs": lake.SONGS_SCHEMA,
    "artists": lake.ARTISTS_SCHEMA,
    "users": lake.USERS_SCHEMA,
    "time": lake.TIME_SCHEMA,
    "songplays": lake.SONGPLAYS_SCHEMA,
}


def lake_tables(out: TableStore) -> dict[str, DataFrame]:
    """The stored lake tables (``<name>_table.parquet``), read with their declared schemas and
    registered as temporary views under their names for SQL."""
    return out.register(LAKE_SCHEMAS, suffix="_table.parquet")


# ---------------------------------------------------------------- gated


def gated_stage_frames(spark: SparkSession, log_paths, song_paths,
                       json_paths: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Staged events (by path mapping) and songs (by key name) from raw files, text as given."""
    fields = gated.staging_event_fields(json_paths)
    lines = read_json_by_paths(spark, log_paths, json_paths, [f.name for f in fields])
    events = gated.staging_events(lines, [f"$['{f.name}']" for f in fields])
    songs = gated.staging_songs(read_json_by_name(spark, song_paths, SONG_KEYS, recursive=True))
    return events, songs


def check_staging_widths(events: DataFrame, songs: DataFrame, json_paths: Sequence[str]) -> None:
    """Raise ``StagingError`` naming each staging table and column holding text over 256 bytes."""
    ev = width_violations(events, gated.staging_event_fields(json_paths), "staging_events")
    sg = width_violations(songs, gated.STAGING_SONGS, "staging_songs")
    bad = ev.unionByName(sg).where(F.col("over_width_rows") > 0).collect()
    if bad:
        detail = "; ".join(f"{r.table_name}.{r.column_name}: {r.over_width_rows} values up to "
                           f"{r.max_bytes} bytes" for r in bad)
        raise StagingError(f"text wider than {gated.TEXT} bytes: {detail}")


def gated_stage(spark: SparkSession, log_paths, song_paths, json_paths: Sequence[str],
                store: TableStore) -> None:
    """Replace both staging tables from raw files, after checking every text width.

    Rows are materialized once in the shared checkpoint folder; a width
    violation raises before either table is touched.
    """
    events, songs = gated_stage_frames(spark, log_paths, song_paths, json_paths)
    events = materialize(events)
    songs = materialize(songs)
    check_staging_widths(events, songs, json_paths)
    store.overwrite("staging_events", events)
    store.overwrite("staging_songs", songs)


GATED_SCHEMAS = {
    "songplays": gated.SONGPLAYS_SCHEMA,
    "users": gated.USERS_SCHEMA,
    "songs": gated.SONGS_SCHEMA,
    "artists": gated.ARTISTS_SCHEMA,
    "time": gated.TIME_SCHEMA,
}


def _staging_events_schema(json_paths: Sequence[str]) -> str:
    return ddl(gated.staging_event_fields(json_paths))


def _staging_songs_schema() -> str:
    return ddl(gated.STAGING_SONGS)


def gated_schemas(json_paths: Sequence[str]) -> dict[str, str]:
    """The seven gated tables: two staging tables and the star schema."""
    return {"staging_events": _staging_events_schema(json_paths),
            "staging_songs": _staging_songs_schema(), **GATED_SCHEMAS}


def reset_gated(store: TableStore, json_paths: Sequence[str]) -> None:
    """Drop the seven gated tables and create them empty."""
    store.reset(gated_schemas(json_paths))


def load_dimension(store: TableStore, name: str, rows: DataFrame | str, append: bool = True,
                   guard_nulls: bool = True) -> DataFrame:
    """Append ``rows`` to a gated dimension (or truncate and reload it), then require it non-empty.

    ``rows`` is a DataFrame or the text of a Spark SQL query over the
    session's tables; its columns bind to the table's by position. NOT NULL
    columns are checked while the new rows are written, and a write that fails
    adds none. A reload is staged in full first, so a failure leaves the old rows. The check
    afterwards passes on old rows even when there were no new ones.
    """
    if isinstance(rows, str):
        rows = store.spark.sql(rows)
    schema = GATED_SCHEMAS[name]
    rows = quality.require_values(positional(rows, schema), name, gated.NOT_NULL[name] if guard_nulls else ())
    with quality.refused_nulls():
        if append:
            store.append(name, rows)
        else:
            store.reload(name, rows, schema)
    stored = store.read(name, schema)
    quality.require_rows(stored, name)
    return stored


def gated_load(spark: SparkSession, log_paths, song_paths, json_paths: Sequence[str],
               store: TableStore, checks: Sequence[quality.Check] = ()) -> DataFrame:
    """Gated run: replace staging, append the fact, check it, then load and check each dimension.

    Any failed check raises and stops the run; the dimensions load only after
    the fact's checks pass. At the end the configured ``checks`` run on the stored
    tables, and the job fails if one of them does not pass. Returns the stored fact.
    """
    use_utc(spark)
    gated_stage(spark, log_paths, song_paths, json_paths, store)
    events = store.read("staging_events", _staging_events_schema(json_paths))
    songs = store.read("staging_songs", _staging_songs_schema())

    _append_checked(store, "songplays", positional(gated.songplays(events, songs), gated.SONGPLAYS_SCHEMA),
                    gated.NOT_NULL["songplays"])
    fact = store.read("songplays", gated.SONGPLAYS_SCHEMA)
    found = gated.fact_checks(fact).first()
    if not found.passed:
        raise quality.DataQualityError(
            f"songplays checks failed: rows={found.row_count}, "
            f"null start_time={found.null_start_time}, null userid={found.null_userid}")

    load_dimension(store, "users", gated.users(events))
    load_dimension(store, "songs", gated.songs(songs))
    load_dimension(store, "artists", gated.artists(songs))
    load_dimension(store, "time", gated.time(fact))
    if checks:
        store.register(GATED_SCHEMAS)
        quality.enforce(quality.run_checks(spark, list(checks)))
    return store.read("songplays", gated.SONGPLAYS_SCHEMA)


def gated_fact_rows(raw_logs: DataFrame, staged_songs: DataFrame, json_paths: Sequence[str],
                    keep: tuple[str, ...] = ()) -> DataFrame:
    """Gated fact rows for raw log rows, with raw columns named in ``keep`` (e.g. ``log_file``) last."""
    events = gated.staging_events(raw_logs, list(json_paths), keep=keep)
    return gated.songplays(events, staged_songs, keep=keep)


def period_backfill(spark: SparkSession, log_paths, staged_songs: DataFrame,
                    json_paths: Sequence[str], store: TableStore, table: str = "songplays",
                    days: Sequence[dt.date] = ()) -> DataFrame:
    """Rebuild the gated fact's ``load_date`` slices for the files in ``log_paths``.

    ``load_date`` is the date in each row's file name, so late rows stay in the
    slice of the file that brought them. The slices present in the new rows are
    replaced, and so are those of ``days``, which end up empty when their files hold
    no plays any more. Every other day is left untouched.
    """
    use_utc(spark)
    raw = read_json(spark, log_paths, LOG_SCHEMA, file_path_column="log_file")
    rows = gated_fact_rows(raw, staged_songs, json_paths, keep=("log_file",))
    name = F.substring_index("log_file", "/", -1)
    sliced = rows.withColumn("load_date", file_date(name)).drop("log_file")
    emptied = set(days)
    if days:  # Only then are the rows read twice.
        sliced = materialize(sliced)
        emptied -= {r.load_date for r in sliced.select("load_date").distinct().collect()}
    store.replace_slices(table, sliced, ["load_date"])
    for day in emptied:
        store.overwrite(f"{table}/load_date={day}", spark.createDataFrame([], gated.SONGPLAYS_SCHEMA))
    return store.read(table, gated.SONGPLAYS_SCHEMA + ", load_date date")


def day_files(log_root: str, day: dt.date) -> str:
    """Glob of every shard's log file for one day, plain (``log_data/2018/11/2018-11-12-events*.json``) or gzipped."""
    return f"{log_root.rstrip('/')}/{day:%Y}/{day:%m}/{day:%Y-%m-%d}-events*.json{{,.gz}}"


def landed_files_load(spark: SparkSession, manifest: DataFrame, raw_logs: DataFrame,
                      staged_songs: DataFrame, json_paths: Sequence[str], start: dt.datetime,
                      end: dt.datetime, store: TableStore, table: str = "songplays") -> DataFrame:
    """Append the gated fact rows of log files that landed in [start, end) per the manifest.

    ``raw_logs`` holds raw log rows with their ``log_file``. A file landing
    late loads in its landing window, not its date's; a repeated manifest row
    selects its file once. Returns the rows appended for the window, each with
    its ``log_file``.
    """
    use_utc(spark)
    files = landed_paths(manifest, start, end).withColumnRenamed("file_path", "log_file")
    chosen = raw_logs.join(files, "log_file", "left_semi")
    rows = gated_fact_rows(chosen, staged_songs, json_paths, keep=("log_file",))
    rows = materialize(rows)
    store.append(table, rows)
    return rows


# ---------------------------------------------------------------- users merge

USERS_LATEST_SCHEMA = (
    "user_id int, first_name string, last_name string, gender string, level string, updated_at timestamp"
)


def merge_latest_users(store: TableStore, batch_logs: DataFrame, table: str = "users_latest") -> DataFrame:
    """Upsert one batch of log rows into a one-row-per-listener users table.

    New listeners are inserted; stored ones are updated when the batch holds a
    later event (by ts, then sessionId, then itemInSession). The merge is a
    union with the stored rows and one ``max_by`` per listener, so batch order
    and repeated batches do not change the result. The table is reloaded from
    a fully written copy.
    """
    incoming = activity.latest_profile_rows(batch_logs)
    stored = store.read(table, USERS_LATEST_SCHEMA + ", ts bigint, session_id bigint, item bigint")
    merged = activity.newest_per_listener(stored.unionByName(incoming))
    store.reload(table, merged, USERS_LATEST_SCHEMA + ", ts bigint, session_id bigint, item bigint")
    return store.read(table, USERS_LATEST_SCHEMA + ", ts bigint, session_id bigint, item bigint").drop(
        "ts", "session_id", "item")


# ---------------------------------------------------------------- file selection loads


def delimited_song_load(spark: SparkSession, paths, *, delimiter: str = ",",
                        header_lines: int = 1) -> DataFrame:
    """Gated songs staging rows from delimited text files, by column position.

    Fields are in staging order; ``header_lines`` lines at the top of every
    file are skipped; quotes are ordinary characters. An empty field is NULL
    for numbers and '' for text.
    """
    names = [f.name for f in gated.STAGING_SONGS]
    text = read_delimited(spark, paths, names, delimiter=delimiter, header_lines=header_lines)
    return gated.staging_songs(text)


def prefix_song_load(spark: SparkSession, root: str, prefix: str) -> DataFrame:
    """Every raw song file under a key prefix (any depth below it), keys as given."""
    return read_prefix(spark, root, prefix, SONG_SCHEMA)


def period_stage(spark: SparkSession, root: str, template: str, run_date: dt.date,
                 json_paths: Sequence[str]) -> DataFrame:
    """Gated events staging rows of exactly the log files under the period's rendered prefix.

    The template is filled from the run's execution date (``str.format``
    names: year, month, day, ds); every file below the prefix is staged, late
    rows included, and a period without files gives no rows.
    """
    prefix = render_period(template, run_date)
    fields = gated.staging_event_fields(json_paths)
    lines = read_json_by_paths(spark, prefix_glob(root, prefix), json_paths,
                               [f.name for f in fields], recursive=True)
    return gated.staging_events(lines, [f"$['{f.name}']" for f in fields])
