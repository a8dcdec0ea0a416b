"""A hand-written edge fixture of six log lines and five song records, all made up.

It separates the three profiles: two recordings of one title, a duplicated
song record, a NULL song id, a match only after rounding, a logged-out line,
a level change within one second, a match on a page that is not a play, and
2018-12-31 (ISO week 1 of 2019, calendar year 2018).
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession

from cadence.sources.tables import LOG_SCHEMA

SONG_COLUMNS = ("song_id", "title", "artist_id", "artist_name", "duration", "year",
                "artist_location", "artist_latitude", "artist_longitude")

SONGS = [
    ("S1", "Alpha", "A1", "Ann", 200.4, 2001, "Oslo", 59.5, 10.75),
    ("S2", "Alpha", "A1", "Ann", 310.0, 0, "", 59.5, 10.75),
    ("S3", "Beta", "A2", "Bo", 152.5, 1999, "Lima", None, None),
    ("S3", "Beta", "A2", "Bo", 152.5, 1999, "Lima", None, None),
    (None, "Gamma", "A3", "Cy", 99.0, 2005, "Rome", 41.9, 12.5),
]

# ts, page, userId, gender, level, sessionId, song, artist, length, userAgent
EVENTS = [
    (1541903636796, "NextSong", "1", "F", "free", 583, "Alpha", "Ann", 200.4, "X Mobile"),
    (1541903636900, "NextSong", "1", "F", "paid", 583, "Alpha", "Ann", 200.1, "X Mobile"),
    (1546214400000, "NextSong", "2", "M", "free", 7, "Beta", "Bo", 153.4, None),
    (1546218000000, "NextSong", "2", "M", "free", 7, "Nope", "Bo", 100.0, "Desktop"),
    (1546221600000, "Home", "", None, "free", 8, None, None, None, "Desktop"),
    (1546225200000, "Home", "3", "F", "paid", 9, "Alpha", "Ann", 310.0, "Desktop"),
]


def song_records() -> list[dict]:
    out = []
    for i, row in enumerate(SONGS):
        rec = dict(zip(SONG_COLUMNS, row))
        rec["num_songs"] = 1
        rec["track_file"] = f"song_data/A/B/{chr(ord('C') + i)}/TR{i}.json"
        out.append(rec)
    return out


def log_records() -> list[dict]:
    out = []
    for ts, page, uid, gender, level, sid, song, artist, length, agent in EVENTS:
        logged_in = uid != ""
        out.append({
            "artist": artist, "auth": "Logged In" if logged_in else "Logged Out",
            "firstName": f"F{uid}" if logged_in else None, "gender": gender,
            "itemInSession": 0, "lastName": f"L{uid}" if logged_in else None, "length": length,
            "level": level, "location": "Oslo, OS" if logged_in else None,
            "method": "PUT" if page == "NextSong" else "GET", "page": page,
            "registration": 1.5e12 if logged_in else None, "sessionId": sid, "song": song,
            "status": 200, "ts": ts, "userAgent": agent, "userId": uid,
        })
    return out


def log_file_of(ts: int) -> str:
    import datetime as dt
    day = dt.datetime.fromtimestamp(ts / 1000, dt.timezone.utc).date()
    return f"log_data/{day:%Y}/{day:%m}/{day:%Y-%m-%d}-events-s00.json"


def logs_frame(spark: SparkSession) -> DataFrame:
    rows = [dict(r, log_file=log_file_of(r["ts"])) for r in log_records()]
    return spark.createDataFrame(rows, "log_file string, " + LOG_SCHEMA)


def songs_frame(spark: SparkSession) -> DataFrame:
    schema = ("track_file string, num_songs bigint, artist_id string, artist_latitude double, "
              "artist_longitude double, artist_location string, artist_name string, "
              "song_id string, title string, duration double, year bigint")
    return spark.createDataFrame(song_records(), schema)


def write_files(root: str) -> tuple[str, str]:
    """Write the fixture as raw files below ``root``; returns (log glob, song folder)."""
    for rec in log_records():
        path = os.path.join(root, log_file_of(rec["ts"]))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "a", encoding="utf-8") as fh:
            fh.write(json.dumps({k: v for k, v in rec.items() if v is not None}) + "\n")
    for rec in song_records():
        path = os.path.join(root, rec.pop("track_file"))
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            json.dump({k: v for k, v in rec.items() if v is not None}, fh)
    return f"{root}/log_data/*/*/*.json", f"{root}/song_data/"


JSON_PATHS = [f"$['{k}']" for k in (
    "artist", "auth", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "method", "page", "registration", "sessionId", "song", "status", "ts",
    "userAgent", "userId")]
