"""Quality rules for documents, tightened on hosts whose documents often fail them.

Each document is measured and checked on its own.  The share of failing documents
of every host is then shrunk towards that of all hosts with a beta prior fitted to
the hosts' shares, so a host with few documents is not judged by chance.  On a host
whose shrunk share is high, documents that break any rule are rejected; elsewhere
only those that fail the base rules are.  Everything is DataFrame functions: no row
leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sightline.llm.common import SPACES, words
from sightline.sources.parquet import stage

#: Words in a window whose second appearance in a text makes it a repetition.
WINDOW = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
#: Rules that decide on strict hosts only: markup symbols for each word, and characters for each word.
MOST_SYMBOLS = 0.1
WORD_LENGTHS = (2.5, 12.0)
#: Share of failing documents, after shrinking, from which a host is strict.
STRICT_SHARE = 0.05

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _let(value: Column, body) -> Column:
    """`body` of a value that is computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _repeated_words(text_words: Column) -> Column:
    """Words inside windows that occur twice or more in a text, each counted once."""

    def covered(hashes: Column) -> Column:
        by_hash = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def of_pairs(s: Column) -> Column:
            twice = F.filter(
                s,
                lambda x, k: (F.get(s, k + 1)["h"].eqNullSafe(x["h"]))
                | ((k > 0) & F.get(s, F.greatest(k - 1, F.lit(0)))["h"].eqNullSafe(x["h"])),
            )
            starts = F.sort_array(F.transform(twice, lambda x: x["i"]))
            # A window counts as many words as lie before the next repeated one starts.
            return _let(
                starts,
                lambda p: F.aggregate(
                    F.transform(p, lambda x, k: F.least(F.lit(WINDOW), F.coalesce(F.get(p, k + 1) - x, F.lit(WINDOW)))),
                    F.lit(0),
                    lambda total, x: total + x,
                ),
            )

        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(_let(by_hash, of_pairs))

    def windows(h: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(h) - (WINDOW - 1))
        return _let(F.transform(starts, lambda i: F.xxhash64(F.slice(h, i, WINDOW))), covered)

    return F.when(F.size(text_words) < WINDOW, F.lit(0)).otherwise(
        _let(F.transform(text_words, lambda w: F.xxhash64(w)), windows)
    )


def measures(text: Column) -> Column:
    """Struct of `MEASURES` (bigint) for each whole text; NULL counts as empty."""
    text = F.coalesce(text, F.lit(""))
    without = lambda characters: F.char_length(F.translate(text, characters, ""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    repeated_lines = _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))
    of_words = _let(words(text), lambda w: F.struct(F.size(w).alias("n"), _repeated_words(w).alias("repeated")))
    values = F.struct(of_words.alias("w"), repeated_lines.alias("dup"))
    return _let(
        values,
        lambda v: F.struct(
            v["w"]["n"].cast("long").alias("n_words"),
            without(SPACES).cast("long").alias("word_chars"),
            (F.char_length(text) - without("#*$%&|<>")).cast("long").alias("n_symbols"),
            v["dup"].cast("long").alias("n_dup_lines"),
            v["w"]["repeated"].cast("long").alias("n_repeat_words"),
        ),
    )


def base_failed(m: Column) -> Column:
    """Too few words, or too many of them in repeated windows."""
    return (m["n_words"] < LEAST_WORDS) | (100 * m["n_repeat_words"] > MOST_REPEATED_PERCENT * m["n_words"])


def rule_failed(m: Column) -> Column:
    """Breaks the base rules or one that only counts on strict hosts."""
    n = m["n_words"]
    return (
        base_failed(m)
        | (m["n_symbols"] > MOST_SYMBOLS * n)
        | ~m["word_chars"].between(WORD_LENGTHS[0] * n, WORD_LENGTHS[1] * n)
    )


def shrunk_shares(hosts: DataFrame) -> DataFrame:
    """Add `share`, the failing share of each host (`n`, `failed`) under an empirical beta prior.

    The prior's mean is the failing share of all documents; its weight, in
    documents, follows from how much more the hosts' shares differ than chance
    would make them.  Hosts that differ no more than that all get the mean.
    """
    total = hosts.agg(F.sum("n").alias("n"), F.sum("failed").alias("failed"), F.count(F.lit(1)).alias("hosts")).first()
    if not total["n"]:
        return hosts.withColumn("share", F.lit(None).cast("double"))
    mean = total["failed"] / total["n"]
    chance = mean * (1 - mean)
    spread = hosts.agg(F.sum(F.col("n") * F.pow(F.col("failed") / F.col("n") - mean, 2))).first()[0] / total["n"]
    between = spread - chance * total["hosts"] / total["n"]
    weight = max(1.0, chance / between - 1) if between > 0 else float(total["n"])
    return hosts.withColumn("share", (F.col("failed") + weight * mean) / (F.col("n") + weight))


def judge(
    documents: DataFrame, text: Column, host: Column, columns: list[str] | None = None, name: str = "quality"
) -> DataFrame:
    """`columns` of the documents (all by default) and their quality, a struct called `name`.

    The struct holds the measures, `base_failed`, `host_share` and `kept`; an
    existing column of that name is replaced.  NULL hosts are one host; rows and
    repeats are unchanged.  The measured rows are written to shared storage
    once, since hosts are judged before their documents.
    """
    names = [c for c in (documents.columns if columns is None else columns) if c != name]
    measured = stage(documents.select(*names, measures(text).alias(name), host.alias("__host")))
    m = F.col(name)
    counts = measured.groupBy(F.col("__host").alias("__of")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(rule_failed(m)).alias("failed")
    )
    shares = stage(shrunk_shares(stage(counts)).select("__of", "share"))
    strict = F.col("share") >= STRICT_SHARE
    return (
        measured.join(shares, F.col("__of").eqNullSafe(F.col("__host")), "left")
        .withColumn(
            name,
            m.withField("base_failed", base_failed(m))
            .withField("host_share", F.col("share"))
            .withField("kept", ~base_failed(m) & ~(strict & rule_failed(m))),
        )
        .drop("__host", "__of", "share")
    )
