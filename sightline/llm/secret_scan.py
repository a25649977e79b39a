"""Finding secrets in text by patterns and by compression novelty.

Patterns find assignments to sensitive names, access keys and long hexadecimal
strings.  Other strings near a sensitive word are candidates: each one's novelty is
the number of bytes that it adds to the compressed text around it, with a
dictionary of common identifiers already known to the compressor.  Names, paths and
repeated values cost little; a key costs about its full length.  Among other keys, a
key costs only the entropy of its alphabet, so it is also measured without them.
"""

from __future__ import annotations

import asyncio
import builtins
import email.message
import hashlib
import http.client
import http.cookies
import json
import logging
import os
import re
import socket
import sqlite3
import ssl
import urllib.parse
from bisect import bisect_left
from functools import lru_cache
from itertools import accumulate, chain, product
from math import log2

import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Kinds of spans, in the order of equal starts.
KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
LEAST_ASSIGNED = 8
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: A text without any of these has no assignment.
NAMES = ("password", "passwd", "secret", "token", "api")

#: Words that make a string a candidate, if one stands at most NEAR characters before it, other candidates not counted.
SENSITIVE = ("key", "secret", "token", "passw", "credential", "bearer", "auth", "private", "signature")
NEAR = 40
#: Whole runs of 20 or more key characters with a letter and a digit; "=" only ends them, as in NAME=value.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}=*")
#: Characters on either side of a candidate that it is measured against.
AROUND = 512
#: Added bytes from which a candidate is reported, as shares of its alphabet's entropy: without and with other candidates around.
NOVELTY, NOVELTY_AMONG_OTHERS = 1.2, 0.7
HEX_DIGITS = re.compile(r"[0-9a-f]+|[0-9A-F]+")
CLASSES = ((re.compile("[0-9]"), 10), (re.compile("[a-z]"), 26), (re.compile("[A-Z]"), 26), (re.compile("[+/_-]"), 2))


@lru_cache(maxsize=1)
def _compressor() -> zstandard.ZstdCompressor:
    """A compressor that knows common identifiers in the usual spellings: those of a standard library, and of credentials."""
    modules = (asyncio, builtins, email.message, hashlib, http.client, http.cookies, json, logging, os, socket, sqlite3, ssl, urllib.parse)
    known = {name for module in modules for name in (*dir(module), *chain.from_iterable(map(dir, vars(module).values())))}
    library = sorted(name.strip("_") for name in known if len(name) > 5)
    verbs = ("get", "set", "is", "has", "create", "update", "delete", "load", "parse", "read", "write", "client")
    nouns = ("access_key", "api_key", "auth_token", "client_secret", "config", "password", "private_key", "request")
    nouns += ("response", "session_id", "signature", "user_name", "file_path", "public_key", "version", "value")
    # What stands last is found at the least cost.
    names = [*library, *(f"{v}_{n}" for v, n in product(verbs, nouns))]
    camel = ["".join(p.capitalize() for p in n.split("_")) for n in names]
    alphabets = ["ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/=", "0123456789abcdef"]
    known = "\n".join([*alphabets, *names, *camel, *(n.upper() for n in names)]).encode()
    dictionary = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=False)


def novelty(value: str, around: str) -> float:
    """Compressed bytes that `value` adds to what stands around it, as a share of the entropy of its alphabet."""
    size = lambda t: len(_compressor().compress(t.encode(errors="replace")))
    letters = 16 if HEX_DIGITS.fullmatch(value) else sum(n for kind, n in CLASSES if kind.search(value))
    return 8 * (size(around + value) - size(around)) / (len(value) * log2(letters))


def secret_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every secret, by start, then kind; kinds are numbered as in KINDS."""
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    # Matches by start, each with the farthest end up to it: one of them overlaps a span if the last to start before its end does.
    matched = sorted((start, end) for start, _, end in found)
    starts, ends = [start for start, _ in matched], list(accumulate((end for _, end in matched), max))
    if any(word in lower for word in SENSITIVE):
        others_out, left_out = CANDIDATE.sub("", text), 0
        for m in CANDIDATE.finditer(text):
            start, end = m.span()
            at = start - left_out
            left_out += end - start
            near = others_out[max(0, at - NEAR) : at].lower()
            if (
                any(word in near for word in SENSITIVE)
                and not ((before := bisect_left(starts, end)) and ends[before - 1] > start)
                and novelty(m[0], others_out[max(0, at - AROUND) : at + AROUND]) >= NOVELTY
                and novelty(m[0], text[max(0, start - AROUND) : start] + text[end : end + AROUND]) >= NOVELTY_AMONG_OTHERS
            ):
                found.append((start, 3, end))
    return sorted(found)


def find_secrets(text: Column) -> Column:
    """All secrets of each whole text: array of structs `kind`, `start`, `end` (code points, end exclusive).

    Ordered by start, then by kind in the order of KINDS.  Pattern matches of
    one kind never overlap; those of different kinds may.  NULL and empty texts
    have none.
    """

    @F.pandas_udf("array<struct<kind:string,start:bigint,end:bigint>>")
    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in secret_spans(t)] for t in texts], dtype="object"
        )

    return spans(F.coalesce(text, F.lit("")))


def redact(text: Column, mark: str = "[removed]") -> Column:
    """Each text with `mark` in place of every secret, overlapping ones together; NULL stays NULL."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        def without(t: str | None) -> str | None:
            if t is None:
                return None
            parts, at = [], 0
            for start, _, end in secret_spans(t):
                if start >= at:
                    parts += [t[at:start], mark]
                at = max(at, end)
            return "".join([*parts, t[at:]])

        return texts.map(without)

    return clean(text)
