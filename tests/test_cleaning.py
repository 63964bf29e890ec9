"""The cleaning pass against a brute-force validator and an exact round trip."""

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from runlens import jobs
from runlens.functions.json import merge_repeated_keys
from runlens.operators.normalize import normalize_events
from runlens.plans import cleaning as Cl
from runlens.sources import tables as S

# Unicode White_Space characters (what counts as blank and is ignored around
# a value).
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0       "
               "         　")


def brute_verdict(text):
    """None for blank lines, else whether the line is exactly one JSON value."""
    stripped = text.strip(WHITE_SPACE)
    if stripped == "":
        return None
    if stripped.startswith("﻿"):
        return False
    try:
        json.loads(stripped)
        return True
    except (ValueError, RecursionError):
        return False


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_verdicts_and_round_trip(spark, folder):
    from .conftest import data_root
    d = os.path.join(data_root(), folder)
    lines = {r.line_id: r.text for r in S.read_table(spark, d, "run_lines").collect()}
    judged = {r.line_id: r for r in Cl.judge_lines(S.run_lines(spark, d)).collect()}
    for line_id, text in lines.items():
        want = brute_verdict(text)
        if want is None:
            assert line_id not in judged
            continue
        got = judged[line_id]
        assert got.kept == want, (line_id, text[:120])
        if want:
            # As text, since NaN differs from itself; this also compares the order of keys.
            assert json.dumps(json.loads(got.clean_text)) == json.dumps(json.loads(text.strip(WHITE_SPACE)))
            escaped = [int(h, 16) for h in re.findall(r"\\u([0-9a-fA-F]{4})", got.clean_text)]
            assert all(code < 0x80 for code in escaped), got.clean_text[:120]
        else:
            assert got.clean_text is None


def test_compaction_rules(spark):
    # Made-up lines for the test, covering the cleaner's edge cases.
    rows = [(1, "c/2024/01/01", '{"b": 1, "a": "\\u00e9"}'), (2, "c/2024/01/01", "  \t "),
            (3, "c/2024/01/01", '{"a":1} x'), (4, "c/2024/01/01", '{"a":1}{"a":2}'),
            (5, "c/2024/01/01", "42"), (6, "c/2024/01/01", "null"),
            (7, "c/2024/01/01", '{"a":NaN}'), (8, "c/2024/01/01", '{"a":1,"a":2}'),
            (9, "c/2024/01/01", '﻿{"a":1}'), (10, "c/2024/01/01", '{"a":1}]'),
            (11, "c/2024/01/01", "1,2"), (12, "c/2024/01/01", '{"a":"x�y"} \r'),
            (13, "c/2024/01/01", '{"k": {"x": 1, "b": 1, "\\u0078": [{"y": 1, "y": "INF :"}]}, "k2": -Infinity}'),
            (14, "c/2024/01/01", "-Infinity"), (15, "c/2024/01/01", '{"a":+Infinity}'),
            (16, "c/2024/01/01", '{"a":-INF}'), (17, "c/2024/01/01", '{"a": 1, "b": "\\"a\\": ", "a": 2.50}'),
            (18, "c/2024/01/01", "{'a':1}"), (19, "c/2024/01/01", "nan")]
    df = spark.createDataFrame(rows, S.RUN_LINES_SCHEMA)
    got = {r.line_id: (r.kept, r.clean_text) for r in Cl.judge_lines(df).collect()}
    assert 2 not in got
    assert got[1] == (True, '{"b":1,"a":"é"}')
    assert got[5] == (True, "42") and got[6] == (True, "null")
    assert got[12] == (True, '{"a":"x�y"}')
    assert got[7] == (True, '{"a":NaN}') and got[8] == (True, '{"a":2}')
    assert got[13] == (True, '{"k":{"x":[{"y":"INF :"}],"b":1},"k2":-Infinity}')
    assert got[14] == (True, "-Infinity") and got[17] == (True, '{"a":2.5,"b":"\\"a\\": "}')
    for bad in (3, 4, 9, 10, 11, 15, 16, 18, 19):
        assert got[bad] == (False, None), bad


def test_repeated_keys_and_nan_reach_the_typed_fields(spark):
    # Made-up lines for the test.
    texts = ['{"host":"a","event":{"victory":true,"floor_reached":NaN,"victory":false,"playtime":Infinity}}',
             '{"event":{"play_id":"x"},"host":"a","event":{"play_id":"y","victory":1,"ascension_level":3}}']
    df = spark.createDataFrame([(k, "c/2024/01/01", t) for k, t in enumerate(texts)], S.RUN_LINES_SCHEMA)
    one, two = normalize_events(df).orderBy("line_id").collect()
    assert (one.host, one.victory, one.floor_reached, one.playtime) == ("a", False, 0, 0)
    assert (two.play_id, two.victory, two.ascension_level) == ("y", True, 3)


def test_clean_job_writes_and_records(spark, sf0001):
    out = jobs.clean_run_logs(spark, sf0001)
    stats = jobs.clean_stats(spark, sf0001)
    total = [r for r in stats.collect() if r.path is None][0]
    assert out.where("kept").count() == total.kept
    assert out.where("not kept").count() == total.rejected


def test_numbers_keep_their_spelling(spark):
    # Made-up lines for the test.
    texts = ['{"a": 1.10, "b": [1.0, 1e3, 1e400]}', '{"a": 0.12345678901234567890123, "b": "x  \\" y\\u00e9 \\n"}']
    df = spark.createDataFrame([(k, "c/2024/01/01", t) for k, t in enumerate(texts)], S.RUN_LINES_SCHEMA)
    got = [r.clean_text for r in Cl.judge_lines(df).orderBy("line_id").collect()]
    assert got == ['{"a":1.10,"b":[1.0,1e3,1e400]}', '{"a":0.12345678901234567890123,"b":"x  \\" yé \\n"}']


def test_second_pass_keeps_skipped_files(spark, tmp_path):
    # Made-up lines for the test.
    root = str(tmp_path / "clean")
    files = lambda *rows: spark.createDataFrame(rows, S.FILE_SCHEMA)
    lines = lambda *rows: spark.createDataFrame(rows, S.RUN_LINES_SCHEMA)
    first = lines((1, "c/2024/01/01", "{}"), (2, "c/2024/01/02", "[1]"))
    Cl.run_cleaning(first, files(("c/2024/01/01", 3, 1), ("c/2024/01/02", 4, 1)), f"{root}/ledger", root)
    read = lambda: {(r.path, r.line_id, r.kept) for r in Cl.cleaned_lines(spark, root).collect()}
    assert read() == {("c/2024/01/01", 1, True), ("c/2024/01/02", 2, True)}  # a pass without rejected lines
    now = lines((1, "c/2024/01/01", "{}"), (3, "c/2024/01/02", "oops"))
    changed = files(("c/2024/01/01", 3, 1), ("c/2024/01/02", 5, 2))
    Cl.run_cleaning(now, changed, f"{root}/ledger", root)
    assert read() == {("c/2024/01/01", 1, True), ("c/2024/01/02", 3, False)}
    Cl.run_cleaning(now, changed, f"{root}/ledger", root)  # nothing to clean
    assert read() == {("c/2024/01/01", 1, True), ("c/2024/01/02", 3, False)}


def test_only_texts_that_repeat_a_key_are_rewritten(spark):
    # Made-up lines for the test: a key may return in another object, not in its own.
    texts = ['{"a": 1.50, "b": [{"a": 2}, {"a": 3}]}', '{"b": [{"a": 1, "c": 2, "a": "\\u00e9"}]}', "[NaN, 7]", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "at int, text string")
    found = dict(rows.select("at", merge_repeated_keys(F.col("text"))).collect())
    assert found == {0: None, 1: '{"b":[{"a":"é","c":2}]}', 2: None, 3: None}
