"""Token counts of whole texts by byte-pair merging, without producing token ids."""

from __future__ import annotations

import heapq
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from sightline.llm.common import Memo, WordSplitter, bpe_model

#: Distinct words that a Python worker remembers the counts of.
REMEMBERED = 500_000


def merged_length(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Symbols left after merging adjacent pairs, lowest rank first, leftmost first.

    The symbols form a linked list and their mergeable pairs a heap, so a word
    of n symbols takes O(n log n) steps.  `symbols` is used up.
    """
    n = len(symbols)
    following = list(range(1, n + 1))
    before = list(range(-1, n - 1))
    heap = [(ranks[p], i) for i, p in enumerate(zip(symbols, symbols[1:])) if p in ranks]
    heapq.heapify(heap)
    merges = 0
    while heap:
        rank, i = heapq.heappop(heap)
        j = following[i]
        if symbols[i] is None or j == n or ranks.get((symbols[i], symbols[j])) != rank:
            continue  # one of the two has been merged since
        symbols[i] += symbols[j]
        symbols[j] = None
        merges += 1
        k = following[i] = following[j]
        if k < n:
            before[k] = i
            if (r := ranks.get((symbols[i], symbols[k]))) is not None:
                heapq.heappush(heap, (r, i))
        h = before[i]
        if h >= 0 and (r := ranks.get((symbols[h], symbols[i]))) is not None:
            heapq.heappush(heap, (r, h))
    return n - merges


@lru_cache(maxsize=2)
def _chunk_counts(path: str) -> Memo:
    _, merges, suffix = bpe_model(path)
    ranks = {pair: rank for rank, pair in enumerate(merges)}
    split = WordSplitter(path)

    def word_length(word: str) -> int:
        return merged_length([*word[:-1], word[-1] + suffix], ranks)

    of_word = Memo(word_length, REMEMBERED)

    def chunk_length(chunk: bytes) -> int:
        return sum(1 if special else of_word[word] for word, special in split(chunk))

    return Memo(chunk_length, REMEMBERED)


def token_count(text: Column, tokenizer_path: str) -> Column:
    """Number of tokens of each whole text, begin and end tokens not included.

    `tokenizer_path` names a tokenizers JSON file, on every executor, of a BPE
    model whose splitting drops white space.  Special strings inside a text
    count as one token.  NULL, empty and blank texts have 0 tokens.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        of_chunk = _chunk_counts(tokenizer_path).__getitem__
        return pd.Series([sum(map(of_chunk, t.split())) for t in texts], dtype="int64")

    return count(F.coalesce(text, F.lit("")).cast("binary"))
