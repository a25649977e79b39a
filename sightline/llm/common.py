"""Helpers shared by the text operators: bounded memos and word splitting."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer


#: A word is a run of characters other than these six ASCII white-space characters.
SPACES = " \t\n\x0b\x0c\r"
NOT_WORD = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text, in order; NULL and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(SPACES))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, NOT_WORD))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; other letters stay as they are."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


class Memo(dict):
    """Results of a function by argument; emptied when it holds `limit` of them."""

    def __init__(self, function: Callable, limit: int):
        super().__init__()
        self.function = function
        self.limit = limit

    def __missing__(self, key):
        value = self.function(key)
        if len(self) >= self.limit:
            self.clear()
        self[key] = value
        return value


#: The word rule of the lower-casing tokenizer files, as they state it.
WORD_RULE = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: That rule for chunks of Latin letters, digits and marks other than ' and <.
LETTERS, DIGITS, MARKS = "A-Za-zÀ-ÖØ-öø-ÿ", "0-9", r"!-&(-/:;=-@\[-`{-~"
LATIN_WORD = f"[{LETTERS}]+|[{DIGITS}]|[{MARKS}]+"


class WordSplitter:
    """Normalisation, special strings and word splitting of one tokenizer file.

    Works on chunks without ASCII white space, which the tokenizers served here
    never join: a chunk's words don't depend on its neighbours.  Chunks of
    Latin letters and plain marks, most of all text, take a shorter way when
    the file states the usual lower-casing rule.
    """

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        self.normalizer = tokenizer.normalizer
        self.pre_tokenizer = tokenizer.pre_tokenizer
        self.special = {t.content: i for i, t in tokenizer.get_added_tokens_decoder().items()}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")")
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        rules = [p.get("pattern", {}).get("Regex") for p in (spec["pre_tokenizer"] or {}).get("pretokenizers", [])]
        usual = WORD_RULE in rules and "Lowercase" in str(spec["normalizer"])
        self.latin = re.compile(f"[{LETTERS}{DIGITS}{MARKS}]+" if usual else "(?!)")
        self.latin_words = re.compile(LATIN_WORD)
        #: Symbols of the accented Latin letters' bytes.
        self.accented = {
            c: "".join(word for word, _ in self.pre_tokenizer.pre_tokenize_str(chr(c))) for c in range(0xC0, 0x100)
        }

    def __call__(self, chunk: bytes) -> Iterator[tuple[str, bool]]:
        """Each word as its symbol characters, or a special string; the flag tells which."""
        text = chunk.decode(errors="replace")
        if self.latin.fullmatch(text):
            for word in self.latin_words.findall(text.lower()):
                yield word if word.isascii() else word.translate(self.accented), False
            return
        for k, part in enumerate(self.special_pattern.split(text)):
            if k % 2:
                yield part, True
            elif part:
                for word, _ in self.pre_tokenizer.pre_tokenize_str(self.normalizer.normalize_str(part)):
                    yield word, False


@lru_cache(maxsize=2)
def bpe_model(path: str) -> tuple[dict[str, int], list[tuple[str, str]], str]:
    """Vocabulary, merges in rank order and word-end suffix of a tokenizer file."""
    with open(path, encoding="utf-8") as f:
        model = json.load(f)["model"]
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
    return model["vocab"], merges, model["end_of_word_suffix"] or ""
