"""Search normalisation and prefix matching: hand cases and a brute-force pairing."""

from __future__ import annotations

import re

import pandas as pd

from stockflow.functions.text import prefix_match, search_norm, search_tokens

CASES = [
    ("م ر", "مخزن رئيسي", True),
    ("ر م", "مخزن رئيسي", False),
    ("احمد", "أَحْمَد", True),
    ("علبه", "علبة", True),
    ("مستشفي", "مستشفى", True),
    ("b w", "Blue small Widget", True),
    ("b b", "blue widget", False),
    ("lue", "blue widget", False),
    (".", "blue", False),
    ("", "x", True),
    ("a", None, False),
    ("  tab\tsep ", "Tab Separated", True),
]


def test_hand_cases(spark):
    df = spark.createDataFrame(CASES, "query string, text string, want boolean")
    q = search_tokens(search_norm("query"))
    t = search_tokens(search_norm("text"))
    got = df.select("query", "text", "want", prefix_match(q, t).alias("got")).collect()
    for r in got:
        assert r.got == r.want, (r.query, r.text)


WS = re.compile(r"[\t-\r\x1c-\x20\x85   -     　﻿]+")


def _norm(s):
    s = (s or "").lower()
    s = re.sub("[ً-ْـ]", "", s)
    s = s.translate(str.maketrans("أإآةى", "اااهي"))
    return [w for w in WS.split(s) if w]


def _matches(q, t):
    i = 0
    for w in t:
        if i < len(q) and w.startswith(q[i]):
            i += 1
    return i == len(q)
