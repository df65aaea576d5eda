"""Finding benchmark items in documents, also with other numbers, names and units.

Items and documents are reduced to templates, in which each such value is a typed placeholder.
Windows of the templates are joined by hash. Hits at one distance between document and item form
an alignment, which counts only if it fills the item's slots consistently: a question about one
person is not copied by a text that has a different name in each of that person's places.

A document's hits together are its `excerpt`. Each distinct excerpt is aligned once, so wording
that many documents share with many items does not pair them all up.
Everything here is a built-in function.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    greatest,
    isnotnull,
    least,
    lit,
    md5,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    startswith,
    struct,
    substring,
    transform,
    unhex,
    upper,
    when,
    xxhash64,
    zip_with,
)

from cinelake.llm.corpus import DOC_KEY, keyed, sanitized_text, working_tables
from cinelake.operators.joins import dimension_join, salted_join
from cinelake.scratch import materialize

# Windows of larger benchmarks are joined by shuffle. This is about 7 million hashes.
MAX_INDEX_BYTES = 256 * 2**20

# Numbers that are written as words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, mass, volume, time, speed, money and proportion.
UNITS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches ft foot feet yard yards mile miles
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups gallon gallons
    seconds minute minutes hour hours day days week weeks month months year years mph kph
    $ € £ ¥ cent cents dollar dollars euro euros % percent ° degree degrees
""".split()

_WORD_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%°]"
_NAME, _NUMBER, _UNIT = 1, 2, 3
_ITEM_COLUMNS = ["item_id", "item_hash", "item_words"]


def find_benchmark_items(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 8,
    min_words: int = 13,
    min_consistency: float = 0.75,
) -> DataFrame:
    """Which items of `benchmark` (`item_id`, `text`) each document holds.

    A document holds an item if consistent alignments of `window` words or more cover `min_words`
    of the item's words, or all of a shorter item. Punctuation and spacing do not matter, nor does
    the case of a literal copy. A name is any capitalised word. An alignment is consistent if, of
    its distinct replacements, at least the share `min_consistency` is one to one.

    Returns `doc_id`, `text_hash`, `contaminated`, `n_items`, and for the item with the most
    `matched_words` (ties: the smallest id) its `item_id`, `coverage` and `changed_slots`. Null
    texts and texts shorter than a window, on either side, match nothing. Null ids are ids like any
    other, repeated items count once, and repeated documents each get their row.
    """
    texts = keyed(docs)
    with working_tables(docs.sparkSession) as keep:
        index = materialize(_build_item_windows(benchmark, window))
        excerpts = materialize(_find_excerpts(texts.drop("doc_id"), index, window))
        hits = materialize(_build_excerpt_windows(texts, excerpts, window))
        aligned = _alignments(salted_join(hits, index, ["window"], spread_by="excerpt"))
        best = _select_best_matches(
            _find_matches(
                aligned.filter(_consistency_score() >= min_consistency), min_words
            )
        )
        holders = excerpts.select(*DOC_KEY, "excerpt")
        found = keep(
            salted_join(holders, best, ["excerpt"], spread_by="id").drop("excerpt")
        )
    return dimension_join(texts.drop("text"), found, DOC_KEY, "left").select(
        "doc_id",
        "text_hash",
        isnotnull("n_items").alias("contaminated"),
        coalesce("n_items", lit(0)).alias("n_items"),
        "item_id",
        *[
            coalesce(name, lit(0)).alias(name)
            for name in ("matched_words", "coverage", "changed_slots")
        ],
    )


def _symbol(word: Column, folded: Column) -> Column:
    """A word's placeholder, or else the hash of its case-folded form."""
    is_numeral = (word >= "0") & (word < ":")
    is_capitalised = (word != folded) & startswith(word, substring(folded, 1, 1))
    return (
        when(
            is_numeral | folded.isin([number.upper() for number in NUMBER_WORDS]),
            _NUMBER,
        )
        .when(folded.isin([unit.upper() for unit in UNITS]), _UNIT)
        .when(is_capitalised, _NAME)
        .otherwise(xxhash64(folded))
    )


def _is_placeholder(symbol: Column) -> Column:
    return symbol.between(_NAME, _UNIT)


def _explode_windows(
    rows: DataFrame, width: int, positions: Column | None = None
) -> DataFrame:
    """Add the windows of `text` that start at `positions`, or all, with `words` and `symbols`.

    A window has a row for each hash that it is found by, in `window`: that of its `template`, and
    that of its `literal` words, which does not depend on what is capitalised.
    """
    split = rows.withColumn(
        "written", regexp_extract_all("text", lit(_WORD_PATTERN), 0)
    )
    folded = split.withColumn("words", transform("written", lambda word: upper(word)))
    canonical = folded.withColumns(
        {
            "n_words": size("words"),
            "symbols": zip_with("written", "words", _symbol),
            "hashes": transform("words", lambda word: xxhash64(word)),
        }
    )
    if positions is None:
        last = col("n_words") - width
        positions = when(last >= 0, sequence(lit(0), last))
    position = col("position")

    def in_window(name: str) -> list[Column]:
        return [get(name, position + offset) for offset in range(width)]

    hashed = canonical.withColumn("position", explode(positions)).withColumns(
        {
            "template": xxhash64(*in_window("symbols")),
            "literal": xxhash64(*in_window("hashes")),
            "slots": reduce(
                add,
                [
                    _is_placeholder(symbol).cast("int")
                    for symbol in in_window("symbols")
                ],
            ),
            "words": F.slice("words", position + 1, width),
            "symbols": F.slice("symbols", position + 1, width),
        }
    )
    # A template that is mostly placeholders would fit any table of figures, so it is not used.
    both = when(col("slots").between(1, width // 2), array("template", "literal"))
    return hashed.withColumn("window", explode(both.otherwise(array("literal"))))


def _build_item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """The windows of each item as it is written, and in one case, where no word is a name."""
    spellings = explode(array(sanitized_text(), upper(sanitized_text())))
    items = benchmark.select(
        "item_id",
        xxhash64(sanitized_text()).alias("item_hash"),
        spellings.alias("text"),
    )
    renamed = {
        "n_words": "item_words",
        "position": "item_position",
        "words": "originals",
    }
    windows = _explode_windows(items, width).withColumnsRenamed(renamed)
    return windows.select(
        *_ITEM_COLUMNS, "item_position", "originals", "window"
    ).distinct()


def _find_excerpts(texts: DataFrame, index: DataFrame, width: int) -> DataFrame:
    """Each document with windows in `index`: their `positions`, and their digest, `excerpt`.

    Only hashes are joined and gathered, and no more for a document than it has words.
    """
    known = materialize(index.select("window").distinct())
    probes = _explode_windows(texts, width).select(
        *DOC_KEY, "position", "template", "literal", "window"
    )
    hits = dimension_join(probes, known, ["window"], max_bytes=MAX_INDEX_BYTES)
    hit = struct("position", xxhash64("template", "literal").alias("content"))
    listed = hits.groupBy(DOC_KEY).agg(sort_array(collect_set(hit)).alias("hits"))
    first = col("hits")[0]["position"]
    shifted = transform(
        "hits", lambda own: xxhash64(own["position"] - first, own["content"])
    )
    excerpt = unhex(md5(shifted.cast("string")))
    return listed.select(
        *DOC_KEY, col("hits.position").alias("positions"), excerpt.alias("excerpt")
    )


def _build_excerpt_windows(
    texts: DataFrame, excerpts: DataFrame, width: int
) -> DataFrame:
    """The windows of each distinct `excerpt`, read from one of the documents that hold it."""
    one_each = excerpts.groupBy("excerpt").agg(
        F.min(struct(*DOC_KEY, "positions")).alias("holder")
    )
    holders = materialize(one_each.select("excerpt", "holder.*"))
    chosen = dimension_join(texts, holders, DOC_KEY).dropDuplicates(["excerpt"])
    windows = _explode_windows(chosen, width, col("positions"))
    return windows.select("excerpt", "position", "window", "words", "symbols")


def _alignments(hits: DataFrame) -> DataFrame:
    """For each alignment, the item's `places` that it covers and the `replacements` in its slots.

    Neither list can be longer than the item.
    """
    words = hits.select(
        "excerpt",
        *_ITEM_COLUMNS,
        "item_position",
        (col("position") - col("item_position")).alias("distance"),
        posexplode(arrays_zip("symbols", "originals", "words")).alias("offset", "pair"),
    )
    return words.groupBy("excerpt", *_ITEM_COLUMNS, "distance").agg(
        collect_set(col("item_position") + col("offset")).alias("places"),
        collect_set(when(_is_placeholder(col("pair.symbols")), col("pair"))).alias(
            "replacements"
        ),
    )


def _consistency_score() -> Column:
    """The share of replacements that neither split one value in two nor merge two names."""

    def repeats(values: Column) -> Column:
        return size(values) - size(array_distinct(values))

    names = F.filter("replacements", lambda pair: pair["symbols"] == _NAME)
    conflicts = repeats(col("replacements.originals")) + repeats(names["words"])
    return 1 - conflicts / greatest(size("replacements"), lit(1))


def _find_matches(alignments: DataFrame, min_words: int) -> DataFrame:
    """The pairs of a document and an item of which it holds enough."""
    changed = size(
        F.filter("replacements", lambda pair: pair["originals"] != pair["words"])
    )
    places = alignments.withColumn("changed", changed).select(
        "excerpt", *_ITEM_COLUMNS, "changed", explode("places").alias("place")
    )
    covered = places.groupBy("excerpt", *_ITEM_COLUMNS).agg(
        size(collect_set("place")).cast("long").alias("matched_words"),
        F.max("changed").cast("long").alias("changed_slots"),
    )
    return covered.filter(col("matched_words") >= least(lit(min_words), "item_words"))


def _select_best_matches(matches: DataFrame) -> DataFrame:
    ranked = struct(
        (-col("matched_words")).alias("rank"),
        "item_id",
        "matched_words",
        (col("matched_words") / col("item_words")).alias("coverage"),
        "changed_slots",
    )
    best = matches.groupBy("excerpt").agg(
        count("*").alias("n_items"), F.min(ranked).alias("best")
    )
    return best.select("excerpt", "n_items", "best.*").drop("rank")
