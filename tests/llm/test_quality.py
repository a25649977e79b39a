"""Quality measures against plain Python, and the verdicts on hosts."""

from __future__ import annotations

import re
from collections import Counter

from pyspark.sql import functions as F

from sightline.llm import quality
from tests.llm.conftest import odd_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _measured(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_measures_are_exact(spark):
    again = "one two three four five six seven eight nine ten\n"
    texts = [t for _, t in odd_texts()] + [again, again * 2, again * 5, "a " * 7, "a " * 8, "a " * 9, "a " * 30]
    texts += [f"{again}x {again}y {again}", "a\n\n a\na\n", "#<> 1|2\x0b&\n\x0c\n", "x " + again + again[4:] + "z " + again[8:]]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    for text, m in rows.select("text", quality.measures(F.col("text"))).collect():
        assert tuple(m) == _measured(text), text


def test_hosts_that_often_fail_are_judged_strictly(spark):
    fine = " ".join(f"word{i}" for i in range(40))
    marked = fine + " " + "<b> " * 10
    rows = [("good", fine)] * 60 + [("good", marked)] + [("bad", marked)] * 30 + [("bad", fine)] * 30 + [("new", marked)]
    rows += [(None, fine), (None, None), ("good", "too short")]
    documents = spark.createDataFrame([(h, t, "x", 1) for h, t in rows], "host string, text string, quality string, n int")
    judged = quality.judge(documents, F.col("text"), F.col("host"))
    assert judged.columns == ["host", "text", "n", "quality"] and judged.count() == len(rows)
    kept = {(r["host"], r["text"]): r["quality"]["kept"] for r in judged.collect()}
    assert kept["good", fine] and kept["good", marked] and kept["bad", fine] and kept[None, fine]
    assert not kept["bad", marked] and not kept["good", "too short"] and not kept[None, None]
    share = {r["host"]: r["quality"]["host_share"] for r in judged.collect()}
    assert share["good"] < share["bad"] < 0.6
    assert quality.judge(documents.limit(0), F.col("text"), F.col("host")).count() == 0
