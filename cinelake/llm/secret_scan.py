"""Secret detection using regex patterns and token efficiency.

A vocabulary trained on real text encodes words and names as a few long tokens, but splits a random
string into tokens of one or two characters. Long strings with few characters per token are
therefore flagged, unless they look like a digest or an identifier, which are not secrets.
"""

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame

from cinelake.llm.corpus import select_texts
from cinelake.llm.tasks import Columns, map_texts
from cinelake.llm.vocabularies import broadcast_file

RANDOM = "random"

# Secret kind -> (regex, capture group to check, minimum length of that group).
PATTERNS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
            r"([A-Za-z0-9+/_.=-]+)",
            re.IGNORECASE | re.ASCII,
        ),
        2,
        8,
    ),
    "access": (re.compile("AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile("[0-9a-f]{32,}"), 0, 32),
}

_CANDIDATE_PATTERN = re.compile("[A-Za-z0-9+/_-]{20,}={0,2}")
_NON_SECRET_PATTERN = re.compile(
    r"""
      (?:0x)?[0-9A-Fa-f-]+                  # hexadecimal digests, UUIDs and numbers
    | (?:md5|sha(?:1|256|384|512))-.+       # integrity hashes of web resources and packages
    | Qm[1-9A-HJ-NP-Za-km-z]{44}            # content identifiers
    | [0-7][0-9A-HJKMNP-TV-Z]{25}           # ULIDs
    | (?:[A-Z]++[0-9]{0,4}(?:_|$)){3,}+     # names of constants
    | (?:[a-z]++[0-9]{0,4}(?:[_/-]|$)){3,}+ # names and paths in lower case
    """,
    re.VERBOSE,
)
_DIGEST_LABEL_PATTERN = re.compile(
    r"(?:md5|sha-?\d+|checksum|digest|etag|integrity|\bh1)\W{1,4}$", re.IGNORECASE
)
_DIGEST_LABEL_CHARS = 16
# Splits names and paths into words and numbers. Parts of random strings average about 2 characters.
_NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])|[0-9]+")
_MIN_CHARS_PER_NAME_PART = 3.5

# Pre-tokenization regex that byte-level BPE tokenizers apply before merging.
_TOKEN_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# BPE merging takes superlinear time, so very long strings are tokenized in chunks of this size.
_TOKENIZE_CHUNK_CHARS = 4096

Span = tuple[str, int, int]


def scan_secrets(
    docs: DataFrame, ranks_path: str, *, max_chars_per_token: float = 2.0
) -> DataFrame:
    """Return each row's `doc_id` and the `spans` (`kind`, `start`, `end`) of detected secrets.

    `ranks_path` is a tiktoken rank file. The kinds are the keys of `PATTERNS`, whose matches may
    overlap, and "random" for other strings of at least 20 characters that fail the token efficiency
    check. Offsets are in code points, and `end` is exclusive. Spans are sorted by start, then by
    kind in the order above. Rows are scanned independently, so ids may be null or duplicated. Null
    and empty texts have no spans.
    """
    ranks_broadcast = broadcast_file(docs.sparkSession, ranks_path)

    def scan_batch(texts: pa.Array) -> Columns:
        tokenizer = _load_vocabulary(ranks_broadcast.value)
        return [
            [
                _find_secret_spans(text, tokenizer, max_chars_per_token)
                for text in texts.to_pylist()
            ]
        ]

    return map_texts(
        select_texts(docs),
        scan_batch,
        "spans array<struct<kind: string, start: long, end: long>>",
    )


def _find_secret_spans(
    text: str, tokenizer: tiktoken.Encoding, max_chars_per_token: float
) -> list[Span]:
    spans = list(_find_pattern_spans(text))
    matched_mask = bytearray(len(text))
    for _, start, end in spans:
        matched_mask[start:end] = b"\1" * (end - start)
    for candidate in _CANDIDATE_PATTERN.finditer(text):
        start, end = candidate.span()
        if all(matched_mask[start:end]) or _is_digest_or_identifier(candidate):
            continue
        if _chars_per_token(candidate[0], tokenizer) < max_chars_per_token:
            spans.append((RANDOM, start, end))
    return sorted(spans, key=lambda span: span[1])


def _find_pattern_spans(text: str) -> Iterator[Span]:
    for kind, (pattern, group_index, min_length) in PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[group_index]) >= min_length:
                yield kind, *match.span()


def _is_digest_or_identifier(candidate: re.Match) -> bool:
    start = candidate.start()
    parts = _NAME_PART_PATTERN.findall(candidate[0])
    return bool(
        sum(map(len, parts)) >= _MIN_CHARS_PER_NAME_PART * len(parts)
        or _NON_SECRET_PATTERN.fullmatch(candidate[0])
        or _DIGEST_LABEL_PATTERN.search(
            candidate.string, max(0, start - _DIGEST_LABEL_CHARS), start
        )
    )


def _chars_per_token(text: str, tokenizer: tiktoken.Encoding) -> float:
    starts = range(0, len(text), _TOKENIZE_CHUNK_CHARS)
    chunks = (text[start : start + _TOKENIZE_CHUNK_CHARS] for start in starts)
    return len(text) / sum(len(tokenizer.encode_ordinary(chunk)) for chunk in chunks)


@lru_cache(maxsize=1)
def _load_vocabulary(rank_file: bytes) -> tiktoken.Encoding:
    lines = map(bytes.split, rank_file.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "scan", pat_str=_TOKEN_SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
