"""Finding personal data by patterns and by a skip-chain conditional random field.

Patterns find addresses, card numbers and phone numbers that stand as they should.
The field labels every other word with a digit or an @, such as a phone number cut in
two by what follows it, or written in another way further on.  A word's label depends
on its shape, on its direct neighbours and, through skip edges, on the same or a
similar word anywhere in the document.  Labels of words that a pattern matched are
given; loopy message passing carries them along all edges, so that what is personal
data in one place is so in all.

The weights are learned from the patterns' own matches, by pseudo-likelihood: a word's
label given its shape and its neighbours' labels.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Kinds of spans, in order.
KINDS = ("email", "ip", "card", "phone")
#: Those that can hold white space.
SPACED = (2, 3)
# Runs that can start a match; only those with a group are one.  Starting anew at each of their characters would find no more.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?")
IP = re.compile(r"[0-9]++((?:\.[0-9]++){3})?")
CARD = re.compile(r"[0-9]++(?:[\x20-][0-9]++)*+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
NOT_DIGIT = re.compile("[^0-9]+")

#: Words between white space with a digit or an @, and what counts of them.
WORD = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")
CORE = re.compile(r"[+(]*[0-9A-Za-z](?:.*[0-9A-Za-z)])?", re.DOTALL)
#: Layouts of a word; the first that fits counts, and one number more stands for all others.
LAYOUTS = tuple(
    map(re.compile, (r"[^@]+@[^@]+\.[^@]+", r"[0-9]+", r"\+[0-9]+", r"\([0-9]+\)", r"[0-9]+(\.[0-9]+){3}", r"[0-9.]+", r"[0-9().-]+"))
)
#: Digits of a word are told apart up to this number.
MOST_DIGITS = 20
#: Characters that two words must have in common, marks aside, to count as similar.
LEAST_KEY = 6
#: Characters between two neighbours, at most, all of them blank.
GAP = 2
#: About as many documents are learned from, drawn at random.
LEARNED_DOCUMENTS = 50_000
#: Every combination of digits and layout counts as seen so often as an ordinary word, so that unknown ones are taken for one.
ORDINARY = 0.5
#: Probability from which a word counts as personal data.
LEAST_PROBABILITY = 0.5
#: Rounds of message passing, at most, and the change of a message that ends it.
ROUNDS, SETTLED = 20, 1e-3
#: Words whose labels are worked out together.
WORDS = 50_000
OTHER = 0
LABELS = 1 + len(KINDS)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def is_card(digits: str) -> bool:
    return 16 <= len(digits) <= 19 and passes_luhn(digits)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of every pattern match, in order; kinds are numbered as in KINDS."""
    found = []
    if "@" in text:
        found += [(0, *m.span()) for m in EMAIL.finditer(text) if m[1]]
    if text.count(".") > 2:
        small = lambda part: len(part.lstrip("0")) < 4 and int(part.lstrip("0") or 0) < 256
        found += [(1, *m.span()) for m in IP.finditer(text) if m[1] and all(map(small, m[0].split(".")))]
    found += [(2, *m.span()) for m in CARD.finditer(text) if m.end() - m.start() > 15 and is_card(NOT_DIGIT.sub("", m[0]))]
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(NOT_DIGIT.sub("", m[0])) <= 15]
    return found


class Words:
    """The words of some documents that may be personal data, with their neighbours and likes."""

    def __init__(self):
        self.spans: list[tuple[int, int, int]] = []  # document, start, end
        self.shapes: list[tuple[int, int, int]] = []  # digits, layout, whether a card number
        self.labels: list[int] = []  # -1 where no pattern matched
        self.neighbours: list[int] = []  # words whose right neighbour is the next one
        self.likes: list[tuple[int, int]] = []

    def add(self, document: int, text: str, matched: list[tuple[int, int, int]]) -> None:
        """The words of one more document; `matched` are its pattern matches."""
        by_start = sorted((start, end, kind) for kind, start, end in matched)
        at, ahead, last = 0, [], None
        first_like: dict[str, int] = {}
        for m in WORD.finditer(text):
            core = CORE.search(m[0])
            if not core:
                continue
            start, end = m.start() + core.start(), m.start() + core.end()
            while at < len(by_start) and by_start[at][0] < end:
                ahead.append(by_start[at])
                at += 1
            ahead = [x for x in ahead if x[1] > start]
            n, word = len(self.spans), core[0]
            digits = NOT_DIGIT.sub("", word)
            layout = next((k for k, x in enumerate(LAYOUTS) if x.fullmatch(word)), len(LAYOUTS))
            self.spans.append((document, start, end))
            self.shapes.append((min(len(digits), MOST_DIGITS), layout, int(is_card(digits))))
            self.labels.append(1 + ahead[0][2] if ahead else -1)
            if last is not None and start - last <= GAP and text[last:start].isspace():
                self.neighbours.append(n - 1)
            last = end
            key = "".join(filter(str.isalnum, word)).lower()
            if len(key) >= LEAST_KEY:
                # All like words hang on one, a matched one if there is any, so that their edges grow with their number.
                like = first_like.setdefault(key, n)
                if like != n:
                    self.likes.append((like, n))
                    if self.labels[like] < 0 <= self.labels[n]:
                        first_like[key] = n


def _one_hot(values: np.ndarray, size: int) -> np.ndarray:
    """Rows of the identity; -1 gives a row of zeros."""
    return np.vstack([np.eye(size), np.zeros(size)])[values]


class Field:
    """Weights of shapes, of neighbours' labels (left, right) and of likes' labels."""

    SIZES = (MOST_DIGITS + 1, len(LAYOUTS) + 1, 2)

    def __init__(self, shapes: np.ndarray, beside: np.ndarray, alike: np.ndarray):
        self.shapes, self.beside, self.alike = shapes, beside, alike

    @classmethod
    def of_shapes(cls, shapes: np.ndarray) -> np.ndarray:
        return np.hstack([_one_hot(column, size) for column, size in zip(shapes.T, cls.SIZES)])

    @classmethod
    def fit(cls, seen: pd.DataFrame, penalty: float = 0.01, steps: int = 1500, rate: float = 0.05) -> Field:
        """The weights that make labels most probable given shapes and neighbours, `n` being how often each case was seen."""
        known = [(d, layout, 0, OTHER, OTHER, -1, OTHER, ORDINARY) for d in range(cls.SIZES[0]) for layout in range(cls.SIZES[1])]
        seen = pd.concat([pd.DataFrame(known, columns=seen.columns), seen])
        x = cls.of_shapes(seen[["digits", "layout", "card"]].to_numpy())
        left, right, like, label = (_one_hot(seen[c].to_numpy(), LABELS) for c in ("before", "after", "like", "label"))
        n = seen["n"].to_numpy(dtype=np.float64)[:, None]
        weights = [np.zeros((x.shape[1], LABELS)), np.zeros((LABELS, LABELS)), np.zeros((LABELS, LABELS))]
        means, squares = ([np.zeros_like(w) for w in weights] for _ in range(2))
        for step in range(1, steps + 1):
            shapes, beside, alike = weights
            scores = x @ shapes + left @ beside + right @ beside.T + like @ (alike + alike.T)
            odds = np.exp(scores - scores.max(axis=1, keepdims=True))
            missed = n * (label - odds / odds.sum(axis=1, keepdims=True))
            of_like = like.T @ missed
            slopes = [x.T @ missed, left.T @ missed + missed.T @ right, of_like + of_like.T]
            for w, mean, square, slope in zip(weights, means, squares, slopes):
                slope = slope - penalty * w
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope**2 - square)
                w += rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return cls(weights[0], weights[1], weights[2] + weights[2].T)

    def probabilities(self, words: Words) -> np.ndarray:
        """Probability of each label for each word, by loopy message passing."""
        labels = np.array(words.labels)
        own = self.of_shapes(np.array(words.shapes)) @ self.shapes
        first = np.array(words.neighbours, dtype=np.int64)
        # Whoever has no neighbour on a side stands next to an ordinary word.
        alone = np.ones((2, len(labels)), dtype=bool)
        alone[0, first + 1] = alone[1, first] = False
        own += alone[0][:, None] * self.beside[OTHER] + alone[1][:, None] * self.beside[:, OTHER]
        own[labels >= 0] = np.where(_one_hot(labels[labels >= 0], LABELS) > 0, 0, -1e3)

        like = np.array(words.likes, dtype=np.int64).reshape(-1, 2)
        source = np.concatenate([first, first + 1, like[:, 0], like[:, 1]])
        target = np.concatenate([first + 1, first, like[:, 1], like[:, 0]])
        n, m = len(first), len(like)
        back = np.concatenate([np.arange(n, 2 * n), np.arange(n), np.arange(2 * n + m, 2 * n + 2 * m), np.arange(2 * n, 2 * n + m)])
        pair = np.stack([self.beside, self.beside.T, self.alike])[np.repeat([0, 1, 2], [n, n, 2 * m])]
        messages = np.zeros((len(source), LABELS))
        for _ in range(ROUNDS):
            believed = own + np.column_stack([np.bincount(target, weights=x, minlength=len(own)) for x in messages.T])
            sent = (believed[source] - messages[back])[:, :, None] + pair
            after = np.logaddexp.reduce(sent, axis=1)
            after -= np.logaddexp.reduce(after, axis=1)[:, None]
            change = np.abs(after - messages).max(initial=0)
            messages = after
            if change < SETTLED:
                break
        believed = own + np.column_stack([np.bincount(target, weights=x, minlength=len(own)) for x in messages.T])
        return np.exp(believed - np.logaddexp.reduce(believed, axis=1)[:, None])


def learn(documents: DataFrame, text: Column) -> Field:
    """Weights from the patterns' matches in about LEARNED_DOCUMENTS documents; the driver gets counts of distinct cases."""
    texts = documents.select(text.alias("text")).where("text IS NOT NULL")
    share = min(1.0, LEARNED_DOCUMENTS / max(1, documents.count()))
    chosen = texts.where(F.rand(seed=1) < share) if share < 1 else texts
    columns = ["digits", "layout", "card", "before", "after", "like", "label"]

    def cases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: Counter = Counter()
            for t in batch["text"]:
                words = Words()
                words.add(0, t, pattern_spans(t))
                label = [max(x, OTHER) for x in words.labels]
                before, after, like = {}, {}, {}
                for k in words.neighbours:
                    before[k + 1], after[k] = label[k], label[k + 1]
                for a, b in words.likes:
                    like[a], like[b] = label[b], label[a]
                # Unmatched words like matched ones may be what the patterns miss; they and their neighbours teach nothing.
                unsure = {k for k, x in like.items() if x != OTHER == label[k]}
                unsure |= {k + 1 for k in words.neighbours if k in unsure} | {k for k in words.neighbours if k + 1 in unsure}
                seen.update(
                    (*shape, before.get(k, OTHER), after.get(k, OTHER), like.get(k, -1), label[k])
                    for k, shape in enumerate(words.shapes)
                    if k not in unsure
                )
            yield pd.DataFrame([(*case, n) for case, n in seen.items()], columns=[*columns, "n"])

    counted = chosen.mapInPandas(cases, ", ".join(f"{c} int" for c in columns) + ", n bigint")
    return Field.fit(counted.groupBy(*columns).agg(F.sum("n").alias("n")).orderBy(*columns).toPandas())


def added_spans(texts: list[str], matched: list[list[tuple[int, int, int]]], field: Field) -> list[list[tuple[int, int, int]]]:
    """(kind, start, end) of what the field finds in each text besides its pattern matches."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    words = Words()

    def label() -> None:
        probable = field.probabilities(words)
        best = probable[:, 1:].argmax(axis=1)
        hidden = np.array(words.labels) < 0
        chosen = np.flatnonzero(hidden & (1 - probable[:, OTHER] >= LEAST_PROBABILITY))
        joined = set(words.neighbours)
        for k in chosen.tolist():
            document, start, end = words.spans[k]
            spans, kind = found[document], int(best[k])
            # Neighbours of one kind are parts of one span, unless a word is whole by itself.
            parts = kind in SPACED and not any(card for _, _, card in words.shapes[k - 1 : k + 1])
            if parts and k - 1 in joined and spans and spans[-1] == (kind, spans[-1][1], words.spans[k - 1][2]):
                start = spans.pop()[1]
            spans.append((kind, start, end))

    for k, (text, spans) in enumerate(zip(texts, matched)):
        words.add(k, text, spans)
        if len(words.spans) >= WORDS:
            label()
            words = Words()
    if words.spans:
        label()
    return found


def find_personal_data(spark: SparkSession, text: Column, field: Field) -> Column:
    """All personal data of each whole text: array of structs `kind`, `start`, `end` (code points, end exclusive), `matched`.

    Ordered by kind as in KINDS, then by start.  `matched` tells pattern matches
    from what the field added; those of one kind never overlap.  NULL and empty
    texts have none.
    """
    shared = spark.sparkContext.broadcast(field)

    @F.pandas_udf("array<struct<kind:string,start:bigint,end:bigint,matched:boolean>>")
    def spans(texts: pd.Series) -> pd.Series:
        matched = [pattern_spans(t) for t in texts]
        added = added_spans(list(texts), matched, shared.value)
        both = (sorted([*((*s, True) for s in m), *((*s, False) for s in a)]) for m, a in zip(matched, added))
        return pd.Series(
            [[{"kind": KINDS[k], "start": s, "end": e, "matched": m} for k, s, e, m in found] for found in both], dtype="object"
        )

    return spans(F.coalesce(text, F.lit("")))
