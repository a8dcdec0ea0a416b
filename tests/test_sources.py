"""Raw-file readers: JSON by inference, by key name and by path; delimited text; prefixes and periods.

All files here are small made-up records written by the tests themselves.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from cadence.sources import files
from cadence.sources.files import (
    landed_paths,
    read_delimited,
    read_json,
    read_json_by_name,
    read_json_by_paths,
    read_prefix,
    render_period,
)
from cadence.sources.jsonpaths import extract_by_paths, top_level_key


def _write(path: str, text: str) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_json_lines_inferred_and_pretty_printed(spark, workdir):
    _write(f"{workdir}/lines/a.json", '{"a": 1, "b": "x"}\n{"a": 2}\n')
    _write(f"{workdir}/pretty/p.json", json.dumps({"a": 3, "b": "y"}, indent=2))
    lines = read_json(spark, f"{workdir}/lines")
    assert sorted(r.a for r in lines.collect()) == [1, 2]
    pretty = read_json(spark, f"{workdir}/pretty", multi_line=True)
    assert [(r.a, r.b) for r in pretty.collect()] == [(3, "y")]


def test_json_by_name_missing_extra_and_quoted(spark, workdir):
    _write(f"{workdir}/s.json",
           '{"userId": "39", "level": "free", "extra": 1}\n{"level": "paid"}\n{"userId": 40}\n')
    df = read_json_by_name(spark, f"{workdir}/s.json", ["userId", "level", "absent"])
    rows = sorted((r.userId or "", r.level or "", r.absent) for r in df.collect())
    assert rows == [("", "paid", None), ("39", "free", None), ("40", "", None)]
    assert df.columns == ["userId", "level", "absent"]


def test_broken_json_line_fails_the_load(spark, workdir):
    _write(f"{workdir}/bad.json", '{"a": 1}\n{"a": \n')
    with pytest.raises(Exception, match="FAILED_READ_FILE|MALFORMED"):
        read_json_by_name(spark, f"{workdir}/bad.json", ["a"]).collect()


def test_json_paths_top_level_nested_and_missing(spark, workdir):
    _write(f"{workdir}/p.json", '{"userId": "7", "song": {"title": "T", "tags": ["x", "y"]}}\n')
    paths = ["$['userId']", "$['song']['title']", "$.song.tags[1]", "$['nope']"]
    df = read_json_by_paths(spark, f"{workdir}/p.json", paths, ["uid", "title", "tag", "nope"])
    assert [tuple(r) for r in df.collect()] == [("7", "T", "y", None)]
    with pytest.raises(ValueError):
        read_json_by_paths(spark, f"{workdir}/p.json", paths[:2], ["a", "b", "c"])


def test_json_paths_ignore_case_and_blank_lines_and_reach_nested_folders(spark, workdir):
    os.makedirs(f"{workdir}/logs/2018/11")
    _write(f"{workdir}/logs/2018/11/a.json", '{"userid": 7, "song": {"title": "T"}}\n\n{"userId": "8", "USERID": "9"}\n')
    df = read_json_by_paths(spark, f"{workdir}/logs/*", ["$['userId']", "$.song.title"], ["uid", "title"], recursive=True)
    assert sorted(tuple(r) for r in df.collect()) == [("7", "T"), ("8", None)]


def test_broken_line_fails_a_load_by_paths(spark, workdir):
    _write(f"{workdir}/bad.json", '{"a": 1}\n{"a": \n')
    with pytest.raises(Exception, match="MALFORMED"):
        read_json_by_paths(spark, f"{workdir}/bad.json", ["$.a"], ["a"]).collect()


def test_path_mapping_over_columns_ignores_case(spark):
    df = spark.createDataFrame([("1", "x")], "userId string, Page string")
    out = extract_by_paths(df, ["$['userid']", "$['page']", "$['missing']"], ["u", "p", "m"])
    assert [tuple(r) for r in out.collect()] == [("1", "x", None)]
    assert top_level_key("$.userId") == "userId" and top_level_key("$['a']['b']") is None


@pytest.mark.parametrize("header_lines", [0, 1, 2])
def test_delimited_skips_header_lines_in_every_file(spark, workdir, header_lines):
    head = "".join(f"h{i}|h|h\n" for i in range(header_lines))
    _write(f"{workdir}/d/1.txt", head + 'a|"q"|1\nb||2\n')
    _write(f"{workdir}/d/2.txt", head + "c|x|\n")
    df = read_delimited(spark, f"{workdir}/d/*.txt", ["k", "v", "n"], delimiter="|",
                        header_lines=header_lines)
    assert sorted(tuple(r) for r in df.collect()) == [("a", '"q"', "1"), ("b", "", "2"), ("c", "x", "")]


def test_delimited_header_skip_with_many_splits(spark, workdir):
    body = "".join(f"{i},v{i}\n" for i in range(20000))
    _write(f"{workdir}/big/1.csv", "h1,h\nh2,h\n" + body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        df = read_delimited(spark, f"{workdir}/big/1.csv", ["i", "v"], header_lines=2)
        assert df.rdd.getNumPartitions() > 4
        assert df.count() == 20000 and df.where(F.col("i").startswith("h")).count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_prefix_reads_nested_files_only_under_prefix(spark, workdir):
    _write(f"{workdir}/song_data/A/B/C/1.json", '{"title": "one"}')
    _write(f"{workdir}/song_data/A/D/2.json", '{"title": "two"}')
    _write(f"{workdir}/song_data/AB/3.json", '{"title": "sibling"}')
    _write(f"{workdir}/song_data/B/4.json", '{"title": "other"}')
    got = read_prefix(spark, workdir, "song_data/A/", "title string")
    assert sorted(r.title for r in got.collect()) == ["one", "two"]
    broad = read_prefix(spark, workdir, "song_data/A", "title string")
    assert sorted(r.title for r in broad.collect()) == ["one", "sibling", "two"]
    assert read_prefix(spark, workdir, "song_data/Z/", "title string").count() == 0


def test_render_period_and_landing_window(spark):
    assert render_period("log_data/{year}/{month:02d}/", dt.date(2018, 12, 15)) == "log_data/2018/12/"
    assert render_period("x/{ds}", dt.date(2019, 1, 2)) == "x/2019-01-02"
    manifest = spark.createDataFrame(
        [("a", dt.datetime(2018, 11, 30, 23, 0, tzinfo=dt.timezone.utc)),
         ("b", dt.datetime(2018, 12, 1, 0, 0, tzinfo=dt.timezone.utc)),
         ("b", dt.datetime(2018, 12, 1, 0, 0, tzinfo=dt.timezone.utc)),
         ("c", dt.datetime(2019, 1, 1, 0, 0, tzinfo=dt.timezone.utc))],
        "file_path string, landed_at timestamp")
    got = landed_paths(manifest, dt.datetime(2018, 12, 1), dt.datetime(2019, 1, 1))
    assert [r.file_path for r in got.collect()] == ["b"]


def test_a_path_without_files_takes_no_rows_from_the_others(spark, workdir):
    for day in (1, 3):
        os.makedirs(f"{workdir}/{day}")
        with open(f"{workdir}/{day}/log.json", "w", encoding="utf-8") as file:
            file.write(f'{{"ts":{day}}}\n')
    paths = [f"{workdir}/{day}/*.json" for day in (1, 2, 3)]
    assert files.read_json(spark, paths, "ts bigint").count() == 2
    assert files.read_json(spark, paths).count() == 2
    assert files.read_json_by_name(spark, paths, ["ts"]).count() == 2
    assert files.read_json_by_paths(spark, paths, ["$['ts']"], ["ts"]).count() == 2
    assert files.read_delimited(spark, paths, ["line"], header_lines=0).count() == 2
    assert files.read_json(spark, paths[1:2], "ts bigint").count() == 0


def test_many_small_files_become_few(spark, workdir):
    for number in range(60):
        with open(f"{workdir}/{number}.json", "w", encoding="utf-8") as file:
            file.write(f'{{"ts":{number}}}')
    packed = files.pack_lines(spark, workdir)
    assert sorted(r.ts for r in files.read_json(spark, packed).collect()) == list(range(60))
    assert all(f.endswith(".gz") for f in spark.read.text(packed).inputFiles())
