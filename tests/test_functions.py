"""Column expressions on small hand-made rows, odd cases included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from seasonlake.functions import anchored_season, key_dataset, loose_season
from seasonlake.functions.keys import written_entry_parts
from seasonlake.sources.seasons import completed_seasons, validate_seasons

KEYS = [
    ("bronze/rosters/season=2000/p.parquet", "rosters", 2000, 2000),
    ("bronze/rosters/season=1999/week=3/p.parquet", "rosters", 1999, 1999),
    ("bronze/rosters/season=2024/p.parquet", "rosters", 2024, 2024),
    ("bronze/rosters/season=abc/p.parquet", "rosters", None, None),
    ("bronze/rosters/notes.txt", "rosters", None, None),
    ("bronze/unregistered/season=1999/p.parquet", None, None, 1999),
    ("bronze/rosters/preseason=1999/p.parquet", "rosters", None, 1999),
    ("bronze/rosters/old/season=1999/p.parquet", "rosters", None, 1999),
    ("bronze/rosters/Season=1999/p.parquet", "rosters", None, None),
    ("bronze/rosters/season=2019 /p.parquet", "rosters", None, None),
    ("bronze/weekly_stats/season=02019/p.parquet", "weekly_stats", 2019, 2019),
    ("bronze/Rosters/season=2019/p.parquet", None, None, 2019),
    ("silver/rosters/season=2019/p.parquet", None, None, 2019),
    ("bronze/rosters/season=2019", "rosters", None, None),
]


def test_key_parsing(spark):
    df = spark.createDataFrame([(k,) for k, *_ in KEYS], "key string")
    got = df.select(
        "key",
        key_dataset(F.col("key")).alias("d"),
        anchored_season(F.col("key")).alias("a"),
        loose_season(F.col("key")).alias("l"),
    ).collect()
    assert {r.key: (r.d, r.a, r.l) for r in got} == {k: (d, a, l) for k, d, a, l in KEYS}


def test_written_entries(spark):
    entries = [
        ("bronze/rosters/season=2020/rosters.parquet", "rosters", 2020),
        ("bronze/rosters/season=2020", "rosters", 2020),
        ("bronze/rosters/season=2020x", None, None),
        ("bronze/scouting/season=2020/x", None, None),
    ]
    df = spark.createDataFrame([(e,) for e, *_ in entries], "e string")
    d, s = written_entry_parts(F.col("e"))
    got = {r.e: (r.d, r.s) for r in df.select("e", d.alias("d"), s.alias("s")).collect()}
    assert got == {e: (d_, s_) for e, d_, s_ in entries}


# Made-up group claims in the shapes identity providers send.
CLAIMS = [
    ("[admin]", None, True),
    ("[admin,analyst]", None, True),
    ("[ admin , analyst ]", None, True),
    ("admin,analyst", None, True),
    ("analyst,admin ", None, False),
    ("admin", None, True),
    ("admins", None, False),
    ("[Admin]", None, False),
    ('["admin"]', None, False),
    ("[]", None, False),
    ("", None, False),
    (None, None, False),
    (None, ["admin", "analyst"], True),
    (None, ["analyst"], False),
    (None, [], False),
    ("[admin]", ["analyst"], False),
]


# Made-up request bodies, valid and broken, checked in a year where 2024 is current.
BODIES = [
    ('{"seasons": [2019, 2020]}', None, [2019, 2020]),
    ('  {"seasons":[2022]}\n', None, [2022]),
    ('{"seasons": [2023, 2023], "note": "rerun \\u00e9t\\u00e9"}', None, [2023]),
    ('{"seasons": [2020, 1950]}', None, [2020, 1950]),
    (None, "not_list", None),
    ("", "not_list", None),
    ('{"seasons": [2024, ', "invalid_json", None),
    ("seasons=2025", "invalid_json", None),
    ("[2020]", "invalid_json", None),
    ('"x"', "invalid_json", None),
    ('{"seasons": []}', "not_list", None),
    ('{"seasons": null}', "not_list", None),
    ('{"seasons": "2020"}', "not_list", None),
    ('{"season": [2020]}', "not_list", None),
    ('{"seasons": ["2020"]}', "not_int", None),
    ('{"seasons": [2020.0]}', "not_int", None),
    ('{"seasons": [2e3]}', "not_int", None),
    ('{"seasons": [true]}', "not_int", None),
    ('{"seasons": [2020, null]}', "not_int", None),
    ('{"seasons": [2024]}', "not_complete", None),
    ('{"seasons": [2020, 2030]}', "not_complete", None),
    ('{"seasons": [' + ", ".join(str(y) for y in range(2000, 2016)) + "]}", "too_many", None),
    ('{"seasons": [' + ", ".join(str(y) for y in range(2009, 2024)) + "]}", None, list(range(2009, 2024))),
    ('{"seasons": [' + ", ".join(str(y) for y in range(2009, 2025)) + "]}", "too_many", None),
    ('{"seasons": ["x", 2030]}', "not_int", None),
    ('{"seasons": [2020]} x', "invalid_json", None),
    ('{"seasons": [2020]}{"a": 1}', "invalid_json", None),
    ('{"seasons": [2020]}]', "invalid_json", None),
    ('{"seasons": [2020], "n": "} x {\\" ]"}', None, [2020]),
    ('{"seasons": [NaN]}', "invalid_json", None),
]


def test_validate_seasons():
    assert validate_seasons([2000], 2001) == [2000]
    assert validate_seasons([2000, 1950], 2001) == [2000, 1950]
    assert validate_seasons(list(range(1986, 2001)), 2001) == list(range(1986, 2001))
    assert validate_seasons([1999, 1999], 2001) == [1999]
    for bad in ([], None, 2000, list(range(1985, 2001)), list(range(1986, 2002)), [2000, 2001], ["1999"], [True]):
        with pytest.raises(ValueError):
            validate_seasons(bad, 2001)
    with pytest.raises(ValueError, match="more than 15"):
        validate_seasons(list(range(1986, 2002)), 2001)


def test_completed_seasons():
    assert completed_seasons(2027) == [2021, 2022, 2023, 2024, 2025, 2026]
    assert completed_seasons(2027, 2010, 2010) == [2010]
    assert completed_seasons(2027, 2012, 2026) == list(range(2012, 2027))
    for start, end in ((2011, 2026), (2020, 2019), (2020, 2027)):
        with pytest.raises(ValueError):
            completed_seasons(2027, start, end)
