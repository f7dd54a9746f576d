"""Detect benchmark contamination in documents, including items with altered numbers, names and units.

Each text is tokenized into two representations: lowercase words, and a template that replaces numbers, names
and units with typed placeholders (slots). Sliding windows of both are hashed and joined with the benchmark's
windows. Matches at the same offset form an alignment, which is accepted only if its slot substitutions are
consistent: a value repeated in the item must map to a value repeated in the document, and vice versa.

Uses only DataFrame expressions. The corpus is scanned, and only matching windows are shuffled.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from apexwatch.llm.frames import exclude_documents
from apexwatch.operators.common import union_all
from apexwatch.operators.joins import broadcast_if_small, size_in_bytes
from apexwatch.scratch import materialize

# Words that are replaced by placeholders in a template.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
UNITS = """
    mm cm m km millimeters centimeters meter meters metre metres kilometer kilometers kilometres
    inch inches ft foot feet yard yards mile miles mph kph
    mg g kg gram grams kilogram kilograms oz ounce ounces lb lbs pound pounds ton tons
    ml l liter liters litre litres cup cups pint pints gallon gallons
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen percent degree degrees
""".split()

# Matches a number with its separators, a run of letters, or a single Han character (Chinese and Japanese have no
# spaces between words). Punctuation and currency symbols act only as delimiters.
_TOKEN = r"[0-9]++(?:[.,][0-9]++){0,8}|[\p{L}\p{M}&&[^㐀-鿿]]++|[㐀-鿿]"


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching documents against benchmark items.

    Matching windows of ``window`` words must cover ``min_words`` of the item, or all of a shorter item. Items with
    fewer than ``min_item_words`` words are skipped because they match by chance. The benchmark index is broadcast
    in shards of about ``shard_bytes``, with one corpus scan per shard.

    A window made up mostly of slots would match any table. If its values differ, it counts only when the alignment
    covers ``min_plain_words`` of the item's non-slot words (or all, if there are fewer) and preserves
    ``min_kept_words`` words, counting non-slot words and distinct unchanged names and units. An item consisting
    entirely of slots only matches verbatim.
    """

    window: int = 8
    min_words: int = 13
    min_item_words: int = 5
    min_consistency: float = 0.8
    shard_bytes: int = 128 << 20
    min_plain_words: int = 5
    min_kept_words: int = 3


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return one row per matching document (``doc_id``, ``text``) and benchmark item (``item_id``, ``text``).

    ``matched_words`` counts how many of the ``item_words`` matched. ``changed_slots`` counts those with substituted
    values, which indicate a question with new parameters. Matching ignores case, whitespace and punctuation, and
    treats each Han character as a word.

    Null and empty texts never match, and long texts are not truncated. Rows with the same ID, including null, count
    as one document or item, so duplicates have no effect. Empty input returns no rows. Other columns are ignored.
    """
    items = _tokenize(benchmark, "item_id").filter(
        F.size("words") >= config.min_item_words
    )
    index = materialize(_item_windows(items, config.window))
    widths = sorted(
        row.width for row in index.select("width").distinct().collect()
    ) or [config.window]
    num_shards = max(math.ceil(size_in_bytes(index) / config.shard_bytes), 1)
    doc_windows = _document_windows(_tokenize(docs, "doc_id"), widths)
    shard_matches = []
    for shard in range(num_shards):
        index_shard = index.filter(
            F.pmod(F.xxhash64("item_id"), F.lit(num_shards)) == shard
        )
        shard_matches.append(
            materialize(
                _verify_matches(
                    doc_windows.join(F.broadcast(index_shard), "hash"), config
                )
            )
        )
    return union_all(shard_matches)


def flag_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return a ``contaminated`` flag, the match count ``n_items`` and the longest match for each row of ``docs``.

    Ties are broken by the smallest ``item_id``. See ``find_contamination`` for edge cases.
    """
    longest_match = F.expr(
        "min(struct(-matched_words, item_id, matched_words, changed_slots)) AS longest"
    )
    matches_by_doc = find_contamination(docs, benchmark, config).groupBy(
        F.col("doc_id").alias("leaking")
    )
    summary = broadcast_if_small(
        matches_by_doc.agg(F.expr("count(*) AS n_items"), longest_match)
    )
    return (
        docs.select("doc_id")
        .join(summary, F.expr("doc_id <=> leaking"), "left")
        .selectExpr(
            "doc_id",
            "n_items IS NOT NULL AS contaminated",
            "coalesce(n_items, 0) AS n_items",
            "longest.item_id",
            "coalesce(longest.matched_words, 0) AS matched_words",
            "coalesce(longest.changed_slots, 0) AS changed_slots",
        )
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the documents matched by ``find_contamination``, preserving all columns of ``docs``."""
    return exclude_documents(docs, find_contamination(docs, benchmark, config))


def _tokenize(df: DataFrame, id_col: str) -> DataFrame:
    """Tokenize each text into lowercase ``words`` and a ``template`` of the same length."""
    return (
        df.select(
            id_col,
            F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(_TOKEN), 0).alias(
                "tokens"
            ),
        )
        .withColumn("words", F.transform("tokens", lambda token: F.lower(token)))
        .select(
            id_col,
            "words",
            F.zip_with("tokens", "words", _placeholder).alias("template"),
        )
    )


def _placeholder(token: Column, word: Column) -> Column:
    """Replace a number, unit or name with its placeholder.

    Any capitalised word is a potential name. Digits sort before the colon and letters after it, so comparing with
    a colon detects numeric tokens.
    """
    return (
        F.when((word < ":") | word.isin(NUMBER_WORDS), "<number>")
        .when(word.isin(UNITS), "<unit>")
        .when((token != word) & (token != F.upper(token)), "<name>")
        .otherwise(word)
    )


def _item_windows(items: DataFrame, window_size: int) -> DataFrame:
    """Hash the literal and template forms of each item window. All-slot items get only the literal hash."""
    return (
        items.selectExpr(
            "*",
            "size(words) AS item_words",
            f"least(size(words), {window_size:d}) AS width",
        )
        .withColumn(
            "item_plain",
            F.expr("size(filter(template, word -> NOT startswith(word, '<')))"),
        )
        .selectExpr("*", "explode(sequence(0, item_words - width)) AS item_start")
        .selectExpr(
            *("item_id", "item_words", "item_plain", "item_start", "width"),
            "slice(words, item_start + 1, width) AS literal",
            "slice(template, item_start + 1, width) AS pattern",
        )
        .withColumn(
            "slots", F.expr("size(filter(pattern, word -> startswith(word, '<')))")
        )
        .selectExpr(
            *(
                "item_id",
                "item_words",
                "item_plain",
                "item_start",
                "width",
                "literal",
                "pattern",
            ),
            "2 * slots > width AS dense",
            "explode(array_distinct(array(xxhash64(literal), xxhash64(if(item_plain = 0, literal, pattern))))) AS hash",
        )
    )


def _document_windows(docs: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one hashed row per document window and representation (words or template).

    Spark hashes a list of arguments the same way as an array, so the window arrays never need to be built.
    """

    def hash_window(tokens_col: str, width: int) -> Column:
        return F.xxhash64(
            *(F.get(tokens_col, F.col("start") + offset) for offset in range(width))
        )

    max_start = F.size("words") - min(widths)
    hashes = [
        hash_window(tokens_col, width)
        for width in widths
        for tokens_col in ("words", "template")
    ]
    window_starts = docs.withColumn(
        "start", F.explode(F.when(max_start >= 0, F.sequence(F.lit(0), max_start)))
    )
    return window_starts.select(
        "doc_id", "words", "start", F.explode(F.array(*hashes)).alias("hash")
    )


def _verify_matches(candidates: DataFrame, config: MatchConfig) -> DataFrame:
    """Validate each alignment's slot consistency, then aggregate coverage per document and item.

    Windows that match verbatim or have at least half non-slot words are marked ``firm``. They are also evaluated
    separately, so an unrelated table next to a quotation cannot mask it. Collected sets are bounded by item length.
    """
    aligned = candidates.selectExpr(
        *(
            "doc_id",
            "item_id",
            "item_words",
            "item_plain",
            "item_start",
            "literal",
            "pattern",
            "dense",
        ),
        "start - item_start AS shift",
        "slice(words, start + 1, width) AS found",
    ).withColumn("firm", F.expr("NOT dense OR found = literal"))
    token_pairs = aligned.selectExpr(
        "*", "posexplode(found) AS (offset, value)"
    ).selectExpr(
        *("doc_id", "item_id", "item_words", "item_plain", "shift", "firm"),
        "item_start + offset AS place",
        "if(startswith(get(pattern, offset), '<'), struct(item_start + offset AS place, "
        "get(pattern, offset) AS kind, get(literal, offset) AS original, value), NULL) AS slot",
    )
    conflict_count_sql = (
        "size(array_distinct(arrays_zip(slots.original, slots.value)))"
        " - least(size(array_distinct(slots.original)), size(array_distinct(slots.value)))"
    )
    plain_count = F.size("places") - F.size("slots")
    unchanged_values = F.expr(
        "filter(slots, slot -> slot.kind != '<number>' AND slot.original = slot.value).value"
    )
    has_min_plain = plain_count >= F.least("item_plain", F.lit(config.min_plain_words))
    is_anchored = has_min_plain & (
        plain_count + F.size(F.array_distinct(unchanged_values))
        >= config.min_kept_words
    )
    coverage_agg = F.expr(
        "array(struct(false AS firm, collect_set(place) AS places, collect_set(slot) AS slots), struct(true AS firm, "
        "collect_set(if(firm, place, NULL)) AS places, collect_set(if(firm, slot, NULL)) AS slots)) AS parts"
    )
    valid_alignments = (
        token_pairs.groupBy("doc_id", "item_id", "item_words", "item_plain", "shift")
        .agg(coverage_agg)
        .select("doc_id", "item_id", "item_words", "item_plain", F.inline("parts"))
        .filter(F.col("firm") | is_anchored)
        .filter(
            F.size("slots") - F.expr(conflict_count_sql)
            >= config.min_consistency * F.size("slots")
        )
        .withColumn(
            "changed",
            F.expr("filter(slots, slot -> slot.original != slot.value).place"),
        )
    )
    return (
        valid_alignments.withColumn("place", F.explode("places"))
        .groupBy("doc_id", "item_id")
        .agg(
            F.expr("min(item_words) AS item_words"),
            F.expr("size(collect_set(place)) AS matched_words"),
            F.expr(
                "size(collect_set(if(array_contains(changed, place), place, NULL))) AS changed_slots"
            ),
        )
        .filter(
            F.col("matched_words") >= F.least("item_words", F.lit(config.min_words))
        )
    )
