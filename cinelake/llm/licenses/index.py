"""A positional inverted index of licence templates, keyed on their rarest words.

Each template is indexed under the rarest word of its key phrases, which every match must contain.
Common words in a document therefore generate no candidates, however often they occur.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cinelake.llm.arrays import LOWER_ALPHANUMERIC, split_words
from cinelake.llm.licenses.templates import Template

# Maximum distance of a notice word from its expected position, e.g. after an inserted name or year.
SLACK_WORDS = 3

# Positions are encoded as `row * _ROW_STRIDE + word`, so offsets never cross into another document.
_ROW_STRIDE = 2**32


class WordPositions:
    """Sorted positions of each licence word in a batch of documents."""

    def __init__(self, texts: pa.Array, vocabulary: Sequence[bytes]):
        words, bounds = split_words(pc.ascii_lower(texts), LOWER_ALPHANUMERIC)
        word_ids = (
            pc.index_in(words, pa.array(vocabulary, words.type))
            .fill_null(-1)
            .to_numpy()
        )
        hit_indices = np.flatnonzero(word_ids >= 0)
        hit_indices = hit_indices[np.argsort(word_ids[hit_indices], kind="stable")]
        rows = np.searchsorted(bounds, hit_indices, side="right") - 1
        positions = rows * _ROW_STRIDE + hit_indices - bounds[rows]
        split_indices = np.searchsorted(
            word_ids[hit_indices], np.arange(1, len(vocabulary))
        )
        self.places = dict(zip(vocabulary, np.split(positions, split_indices)))
        self.word_counts = np.diff(bounds)

    def document_counts(self) -> list[int]:
        """Return the document frequency of each vocabulary word."""
        return [
            len(np.unique(positions // _ROW_STRIDE))
            for positions in self.places.values()
        ]

    def has_word(self, word: bytes, expected: np.ndarray, slack: int = 0) -> np.ndarray:
        """Check whether `word` occurs within `slack` words of each expected position."""
        search = self.places[word].searchsorted
        return search(expected + slack, "right") > search(expected - slack)

    def has_phrase(
        self, phrase: Sequence[bytes], expected: np.ndarray, slack: int
    ) -> np.ndarray:
        """Check whether the exact phrase starts within `slack` words of each expected position."""
        starts = np.add.outer(np.arange(-slack, slack + 1), expected)
        word_matches = [
            self.has_word(word, starts + offset) for offset, word in enumerate(phrase)
        ]
        return np.all(word_matches, axis=0).any(axis=0)


class _Posting(NamedTuple):
    """A word's `position` in a template, and the start position of the key phrase containing it."""

    template: Template
    position: int
    phrase_position: int


class TemplateIndex:
    """Matches templates against `WordPositions`. `weights` maps each licence word to its IDF."""

    def __init__(self, templates: Sequence[Template], weights: Mapping[bytes, float]):
        self._weights = weights
        self._postings = defaultdict(list)
        for template in templates:
            required_words = [
                (word, _Posting(template, start + offset, start))
                for start, phrase in template.key_phrases
                for offset, word in enumerate(phrase)
            ]
            rarest_word, posting = max(
                required_words, key=lambda entry: weights[entry[0]]
            )
            self._postings[rarest_word].append(posting)

    def search(
        self, word_positions: WordPositions, min_coverage: float
    ) -> Iterator[tuple[int, int, Template, float]]:
        """Yield the row index, word position, template and coverage of every match."""
        for word, postings in self._postings.items():
            for posting in postings if len(word_positions.places[word]) else ():
                starts = word_positions.places[word] - posting.position
                starts, coverage = self._intersect(
                    word_positions, posting.template, starts, min_coverage
                )
                is_match = _has_key_phrases(word_positions, posting, starts)
                for start, match_coverage in zip(
                    starts[is_match].tolist(), coverage[is_match]
                ):
                    row, position = divmod(start + posting.phrase_position, _ROW_STRIDE)
                    yield row, position, posting.template, match_coverage

    def _intersect(
        self,
        word_positions: WordPositions,
        template: Template,
        starts: np.ndarray,
        min_coverage: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate starts that meet `min_coverage`, and their IDF-weighted coverage."""
        coverage = np.ones(len(starts))
        total_weight = sum(map(self._weights.get, template.words))
        words_by_weight = sorted(
            enumerate(template.words), key=lambda entry: -self._weights[entry[1]]
        )
        for position, word in words_by_weight:
            is_missing = ~word_positions.has_word(word, starts + position, SLACK_WORDS)
            coverage -= is_missing * self._weights[word] / total_weight
            meets_threshold = coverage >= min_coverage
            starts = starts[meets_threshold]
            coverage = coverage[meets_threshold]
        return starts, coverage


def _has_key_phrases(
    word_positions: WordPositions, posting: _Posting, starts: np.ndarray
) -> np.ndarray:
    """Check for all key phrases. The indexed phrase gets no slack, to avoid duplicate matches."""
    is_match = np.ones(len(starts), bool)
    for position, phrase in posting.template.key_phrases:
        slack = 0 if position == posting.phrase_position else SLACK_WORDS
        is_match &= word_positions.has_phrase(phrase, starts + position, slack)
    return is_match
