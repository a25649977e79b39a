"""Language identification by word pieces, summed over all ways to segment a word.

Each language has a probability for every piece of a fixed public vocabulary.  A
word's probability in a language is the sum, over all its segmentations into
pieces, of the product of their probabilities, which a forward pass computes without
listing the segmentations.  A text's is the product over its words.  The piece
probabilities come from labelled documents: pieces are counted by how often they are
expected in a word's segmentations while all pieces are equally likely.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline.llm.common import words

UNDETERMINED = "und"
#: About as many labelled documents of each language are learned from, chosen by the hash of their text.
LEARNED_DOCUMENTS = 2_500
#: Added to every piece count of a language.
SMOOTHING = 0.1
#: Probability of a character that no piece covers, the same in all languages.
UNKNOWN = 1e-7
#: Characters of the texts that a task scores at once, and words in one forward pass.
CHARACTERS, WORDS = 1 << 23, 1 << 14
#: Letters of a word; longer runs, as in scripts without spaces, are scored in parts that a double can hold.
LONGEST_WORD = 24
LETTERS = re.compile(rf"[^\W\d_]{{1,{LONGEST_WORD}}}")
WORD_START = "▁"
#: Base of the polynomial hash by which pieces are found, and its powers.
HASH_BASE = 0x9E3779B97F4A7C15
HASH_POWERS = [np.uint64(pow(HASH_BASE, k, 1 << 64)) for k in range(LONGEST_WORD + 2)]


def same_length(texts: list[str]) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    """Texts of one length at a time: their positions, and the hashes of their first 0, 1, 2... characters."""
    lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
    for length in np.unique(lengths):
        of_length = np.flatnonzero(lengths == length)
        for start in range(0, len(of_length), WORDS):
            at = of_length[start : start + WORDS]
            codes = np.frombuffer("".join(texts[k] for k in at).encode("utf-32-le"), dtype="<u4")
            hashes = [np.zeros(len(at), dtype=np.uint64)]
            for column in codes.reshape(len(at), length).T:
                hashes.append(hashes[-1] * HASH_POWERS[1] + column)
            yield at, hashes


class Vocabulary:
    """The letter pieces of a sentencepiece model, numbered by hash; one number more stands for uncovered characters."""

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = {model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_byte(i)}
        letters = [p for p in pieces if LETTERS.fullmatch(p.removeprefix(WORD_START)) or p == WORD_START]
        self.longest = max(map(len, letters))
        self.hashes = np.sort(np.concatenate([hashes[-1] for _, hashes in same_length(letters)]))
        self.uncovered = len(letters)
        #: Slots that hold a piece: most parts of words fall into an empty one and need no search.
        self.slots = np.zeros(1 << 20, dtype=bool)
        self.slots[self._slot(self.hashes)] = True

    @staticmethod
    def _slot(hashes: np.ndarray) -> np.ndarray:
        return (hashes * HASH_POWERS[1]) >> np.uint64(44)

    def matches(self, hashes: list[np.ndarray]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """By end, each part of words of one length: start, end, the words in which it is a piece, its numbers there."""
        for end in range(1, len(hashes)):
            for start in range(max(0, end - self.longest), end):
                part = hashes[end] - hashes[start] * HASH_POWERS[end - start]
                rows = np.flatnonzero(self.slots[self._slot(part)])
                number = np.minimum(np.searchsorted(self.hashes, part[rows]), self.uncovered - 1)
                found = self.hashes[number] == part[rows]
                rows, number = rows[found], number[found]
                if end - start == 1:
                    character = np.full(len(part), self.uncovered)
                    character[rows] = number
                    yield start, end, np.arange(len(part)), character
                elif len(rows):
                    yield start, end, rows, number


@lru_cache(maxsize=1)
def vocabulary(path: str) -> Vocabulary:
    return Vocabulary(path)


def expected_pieces(texts: list[str], pieces: Vocabulary) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """How often pieces are expected in the segmentations of words, all pieces being equally likely.

    Gives positions of words, piece numbers and expected counts.
    """
    each = 1 / pieces.uncovered
    for at, hashes in same_length([WORD_START + t for t in texts]):
        spans = list(pieces.matches(hashes))
        forward = np.zeros((len(hashes), len(at)))
        backward = np.zeros_like(forward)
        forward[0] = backward[-1] = 1
        for start, end, rows, _ in spans:
            forward[end, rows] += forward[start, rows] * each
        for start, end, rows, numbers in reversed(spans):
            backward[start, rows] += backward[end, rows] * each
            yield at[rows], numbers, forward[start, rows] * each * backward[end, rows] / forward[-1, rows]


class LanguageModel:
    """Probabilities of every piece, and last of an uncovered character, in each learned language."""

    def __init__(self, languages: list[str], probabilities: np.ndarray, pieces_path: str):
        self.languages = languages
        self.probabilities = probabilities
        self.pieces_path = pieces_path

    def word_scores(self, texts: list[str]) -> np.ndarray:
        """Log-probability of each word in each language, over all its segmentations."""
        scores = np.empty((len(texts), len(self.languages)))
        for at, hashes in same_length([WORD_START + t for t in texts]):
            forward = np.zeros((len(hashes), len(at), len(self.languages)))
            forward[0] = 1
            for start, end, rows, numbers in vocabulary(self.pieces_path).matches(hashes):
                forward[end, rows] += forward[start, rows] * self.probabilities[numbers]
            scores[at] = np.log(forward[-1])
        return scores

    def text_scores(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each text in each language, and its number of words."""
        found = [LETTERS.findall(t.lower()) for t in texts]
        number = {word: k for k, word in enumerate(set().union(*found))}
        # One row for each distinct word, with a last column of ones; runs of letter-like numbers don't count.
        of_words = np.column_stack([self.word_scores(list(number)), np.ones(len(number))])
        of_words[[k for word, k in number.items() if not any(map(str.isalpha, word))]] = 0
        used = np.fromiter(map(number.__getitem__, chain.from_iterable(found)), dtype=np.int64)
        text = np.repeat(np.arange(len(texts)), list(map(len, found)))
        totals = [np.bincount(text, weights=column[used], minlength=len(texts)) for column in of_words.T]
        return np.column_stack(totals[:-1]), totals[-1]


def learn(documents: DataFrame, text: Column, language: Column, pieces_path: str) -> LanguageModel:
    """Piece probabilities from labelled documents; NULL labels and texts are left out.

    The driver gets one number for each language and piece.
    """
    labelled = documents.select(text.alias("text"), language.alias("language")).where("language IS NOT NULL")
    sizes = labelled.groupBy("language").agg(F.count(F.lit(1)).alias("n"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 53)) / (1 << 53)
    chosen = labelled.join(F.broadcast(sizes), "language").where(place < LEARNED_DOCUMENTS / F.col("n"))
    counted = chosen.select("language", F.explode(words(F.lower("text"))).alias("word")).groupBy("language", "word").count()
    # A word takes long for its few bytes, so Spark isn't left to put them into few tasks.
    counted = counted.repartition(2 * documents.sparkSession.sparkContext.defaultParallelism, "language", "word")

    def expected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = vocabulary(pieces_path)
        for batch in batches:
            found = batch.assign(word=batch["word"].map(LETTERS.findall)).explode("word").dropna(subset="word")
            for at, numbers, counts in expected_pieces(found["word"].tolist(), pieces):
                rows = found.iloc[at]
                sums = pd.DataFrame({"language": rows["language"].array, "piece": numbers, "n": counts * rows["count"].array})
                yield sums.groupby(["language", "piece"], as_index=False).sum()

    schema = "language string, piece int, n double"
    sums = counted.mapInPandas(expected, schema).groupBy("language", "piece").agg(F.sum("n").alias("n")).toPandas()
    sums = sums[sums["piece"] < vocabulary(pieces_path).uncovered]
    languages = sorted(sums["language"].unique())
    counts = np.full((len(languages), vocabulary(pieces_path).uncovered + 1), SMOOTHING)
    counts[sums["language"].map({x: k for k, x in enumerate(languages)}), sums["piece"]] += sums["n"]
    probabilities = counts / counts.sum(axis=1, keepdims=True)
    probabilities[:, -1] = UNKNOWN
    return LanguageModel(languages, np.ascontiguousarray(probabilities.T), pieces_path)


def predict(spark: SparkSession, text: Column, model: LanguageModel) -> Column:
    """Struct `language`, `score` for each whole text; the score is the language's share of the text's probability.

    Only letters count, in either case.  Texts that are NULL or have no letter
    are `und` with score 0, and so are all texts of a model without languages.
    Equally probable languages go to the first in alphabetical order.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("language string, score double")
    def of_texts(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        texts = texts.fillna("").reset_index(drop=True)
        result = pd.DataFrame({"language": UNDETERMINED, "score": 0.0}, index=texts.index)
        if known.languages:
            for _, part in texts.groupby(texts.str.len().cumsum() // CHARACTERS):
                scores, n_words = known.text_scores(part.tolist())
                best = scores.max(axis=1, keepdims=True)
                shares = 1 / np.exp(scores - best).sum(axis=1)
                names = np.array(known.languages, dtype=object)[scores.argmax(axis=1)]
                result.loc[part.index[n_words > 0], "language"] = names[n_words > 0]
                result.loc[part.index[n_words > 0], "score"] = shares[n_words > 0]
        return result

    return of_texts(text)
