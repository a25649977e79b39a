"""BPE encoding and decoding with a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that byte-pair merging can
produce.  It starts as one state that every single symbol leads back to.  Each
merge (u, v) then adds a gadget, in rank order: the state behind u loses its arc
v, and the new label uv is added wherever u could be read, leading to a copy of
the state behind v.  A copy keeps the arcs that its original had at that moment,
so a state is known by the arcs removed behind a token's right-hand parts, each
up to the merge that absorbed the part.  Arcs are looked up in that form and
kept in a transition table once used.

Every prefix of a word has one accepted token sequence.  The tokens are compiled into a
table of transitions over characters, which gives the tokens that end at each place of
a word, longest first; the one whose arc exists behind the token before it is taken.
So encoding reads a word once and never searches.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from sightline.llm.common import Memo, WordSplitter, bpe_model

#: Distinct words, and transitions, that a Python worker remembers.
REMEMBERED = 400_000
TRANSITIONS = 1_000_000
#: Added to a character's number where it ends a word.
WORD_END = 0x80000
#: Texts whose ids are handed on together.
TEXTS = 64


class MergeAutomaton:
    """Token automaton of a merge list; labels are the tokens' symbol strings."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str = ""):
        self.ids = vocabulary
        self.suffix = suffix
        self.removed: dict[tuple[str, str], int] = {}
        #: Parts at a label's right and left edge, with the merge that absorbed each.
        self.right: dict[str, tuple] = {}
        self.left: dict[str, tuple] = {}
        never = len(merges)
        for step, (u, v) in enumerate(merges):
            self._add_gadget(step, u, v, never)
        for label in vocabulary:
            self.right.setdefault(label, ((label, never),))
            self.left.setdefault(label, ((label, never),))
        self.arcs = Memo(self._has_arc, TRANSITIONS)
        self.endings = ahocorasick.Automaton()
        for label in vocabulary:
            self.endings.add_word(self._characters(label), label)
        self.endings.make_automaton()

    def _characters(self, label: str) -> str:
        """One character for each symbol of a token: the word-end suffix makes another one of the last."""
        body = label.removesuffix(self.suffix) if self.suffix else label
        return label if body in ("", label) else body[:-1] + chr(ord(body[-1]) + WORD_END)

    def _add_gadget(self, step: int, u: str, v: str, never: int) -> None:
        self.removed[u, v] = step
        behind_v = self.right.get(v, ((v, never),))
        before_u = self.left.get(u, ((u, never),))
        self.right[u + v] = ((u + v, never), (v, step), *behind_v[1:])
        self.left[u + v] = ((u + v, never), (u, step), *before_u[1:])

    def _has_arc(self, pair: tuple[str, str]) -> bool:
        """Whether the state behind one token has an arc for another."""
        behind, label = pair
        for r, absorbed in self.right[behind]:
            for part, merged in self.left[label]:
                step = self.removed.get((r, part))
                # Equal steps: a run of one repeated symbol, merged from the left.
                if step is not None and step < absorbed and step <= merged:
                    return False
        return True

    def encode(self, word: str) -> list[str]:
        """The labels on the one accepted path that spells `word`."""
        characters = self._characters(word + self.suffix)
        behind: list[str | None] = [None] * (len(word) + 1)
        starts = [0] * (len(word) + 1)
        for end, label in self.endings.iter(characters):
            end += 1
            if behind[end] is None:
                start = end - len(label) + (len(self.suffix) if end == len(word) else 0)
                if start == 0 or (behind[start] is not None and self.arcs[behind[start], label]):
                    behind[end], starts[end] = label, start
        path, at = [], len(word)
        while at:
            path.append(behind[at])
            at = starts[at]
        return path[::-1]


@lru_cache(maxsize=2)
def _encoded_chunks(path: str) -> Memo:
    """The token ids of a chunk of text, as the bytes of 32-bit integers."""
    automaton = MergeAutomaton(*bpe_model(path))
    split = WordSplitter(path)
    packed = lambda ids: np.array(ids, dtype="<i4").tobytes()
    of_word = Memo(lambda word: packed([automaton.ids[label] for label in automaton.encode(word)]), REMEMBERED)

    def encode(chunk: bytes) -> bytes:
        return b"".join(packed([split.special[word]]) if special else of_word[word] for word, special in split(chunk))

    return Memo(encode, REMEMBERED)


def encode(documents: DataFrame, key: str, text: Column, tokenizer_path: str) -> DataFrame:
    """Token ids of each whole text: `key` and `ids` (array of int), one row per document.

    `tokenizer_path` names a tokenizers JSON file, on every executor, of a BPE
    model whose splitting drops white space.  No begin or end token is added;
    special strings inside a text give their own id.  NULL, empty and blank
    texts give an empty array.  Repeated rows and NULL keys are kept, other
    columns dropped.  Ids are handed on a few texts at a time, so that a task
    holds those of no more.
    """

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_chunk = _encoded_chunks(tokenizer_path).__getitem__
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS):
                keys, texts = batch.slice(start, TEXTS).columns
                encoded = [b"".join(map(of_chunk, t.split())) for t in texts.to_pylist()]
                ends = np.cumsum([0, *map(len, encoded)]) // 4
                ids = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(encoded))])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), ids)
                yield pa.RecordBatch.from_arrays([keys, lists], ["key", "ids"])

    schema = StructType([StructField("key", documents.schema[key].dataType), StructField("ids", ArrayType(IntegerType()))])
    texts = documents.select(F.col(key).alias("key"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(encode_batches, schema).withColumnRenamed("key", key)


def decode(ids: Column, tokenizer_path: str) -> Column:
    """The labels of the arcs that the ids name, joined by one space.

    The tokenizer files served here have no decoder of their own, so this is
    their decoded text: lower case, with a mark at the end of each word.  Ids
    outside the vocabulary are left out; NULL and empty arrays give "".
    """
    labels = {i: label for label, i in bpe_model(tokenizer_path)[0].items()}
    labels |= {i: label for label, i in WordSplitter(tokenizer_path).special.items()}
    # One constant array for the whole query; no label holds white space, and "" marks an unused id.
    by_id = F.split(F.lit("\n".join(labels.get(i, "") for i in range(max(labels) + 1))), "\n")
    emitted = F.transform(ids, lambda i: F.nullif(F.get(by_id, i), F.lit("")))
    return F.coalesce(F.array_join(emitted, " "), F.lit(""))
