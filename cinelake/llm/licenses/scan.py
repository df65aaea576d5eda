"""Two-pass licence scan: compute IDF weights over the corpus, then match the templates.

No text is shuffled, and the size of the state shared by tasks depends only on the templates.
"""

from collections.abc import Sequence
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.llm.corpus import select_texts
from cinelake.llm.licenses.index import WordPositions, TemplateIndex
from cinelake.llm.licenses.templates import NAMES, NOTICES, Template
from cinelake.llm.tasks import Columns, map_partitions, map_texts, slice_batches

_MATCHES_SCHEMA = (
    "n_words long, "
    "matches array<struct<word: long, label: string, coverage: double, is_name: boolean>>"
)


def scan_licenses(
    docs: DataFrame, notices: Sequence[Template] = NOTICES, *, min_coverage: float = 0.7
) -> DataFrame:
    """Return each row's `doc_id`, `n_words` and licence `matches`, sorted by position in the text.

    Words are runs of digits, letters and non-ASCII characters, with A to Z lower-cased. A template
    matches when all its key phrases occur and the matched words make up at least `min_coverage` of
    its weight. Each match has `word` (the start position of its rarest key phrase), `label`,
    `coverage` and `is_name` (whether the template is in `NAMES`). Ids may be null or duplicated;
    every row counts towards the weights. Null and empty texts have no words and no matches.
    """
    templates = [*NAMES, *notices]
    vocabulary = sorted({word for template in templates for word in template.words})
    index = TemplateIndex(templates, _compute_idf(select_texts(docs), vocabulary))

    def scan_batch(texts: pa.Array) -> Columns:
        word_positions = WordPositions(texts, vocabulary)
        matches = [[] for _ in range(len(texts))]
        for row, position, template, coverage in index.search(
            word_positions, min_coverage
        ):
            matches[row].append((position, template.label, coverage, template in NAMES))
        return [word_positions.word_counts, list(map(sorted, matches))]

    return map_texts(select_texts(docs), scan_batch, _MATCHES_SCHEMA)


def _compute_idf(docs: DataFrame, vocabulary: Sequence[bytes]) -> dict[bytes, float]:
    """Compute the smoothed inverse document frequency of each licence word over all documents."""

    def count_documents(batches):
        doc_freqs = np.zeros(len(vocabulary), np.int64)
        n_docs = 0
        for batch in slice_batches(batches):
            doc_freqs += WordPositions(batch["text"], vocabulary).document_counts()
            n_docs += len(batch)
        yield [np.arange(len(vocabulary)), doc_freqs, np.full(len(vocabulary), n_docs)]

    counts = map_partitions(
        docs.select("text"), count_documents, "word long, holding long, documents long"
    )
    totals = counts.groupBy("word").agg(F.sum("holding"), F.sum("documents")).collect()
    return dict.fromkeys(vocabulary, 1.0) | {
        vocabulary[word_id]: 1 + log((1 + n_docs) / (1 + doc_freq))
        for word_id, doc_freq, n_docs in totals
    }
