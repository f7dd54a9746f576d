"""Exact similarity self-join of labels using trigram Jaccard similarity.

Uses prefix filtering (Xiao et al., "Efficient similarity joins for near duplicate detection", 2008) with
extended prefixes (Wang et al., "Can we beat the prefix filtering?", 2012). With trigrams sorted by ascending
global frequency, the prefixes of two similar labels must share three trigrams. These triples are the join
keys: few unrelated labels share one, even within a series of labels with a long common stem.
During the join, a bitmap of each label's trigrams prunes nearly all remaining false positives
(Sandes et al., "Bitmap filter", 2020).
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.operators.common import evaluate_once
from apexwatch.operators.joins import HotKeys, broadcast_if_small, skew_join
from apexwatch.scratch import materialize

# The triple count is cubic in label length, so strings longer than any DNS label use single trigrams as join keys.
MAX_TRIPLE_KEYED = 64

# Join cost is quadratic in the labels per key, so hot keys are split well before their row count alone would matter.
LABELS_PER_TASK = 1000


def find_similar_labels(
    labels: DataFrame, threshold: float = 0.8, labels_per_task: int = LABELS_PER_TASK
) -> DataFrame:
    """Return all pairs of distinct ``label`` values with a trigram Jaccard similarity of at least ``threshold``."""
    if not 0.7 <= threshold <= 1:
        raise ValueError(
            "below a threshold of 0.7, similar labels need not share three trigrams"
        )
    min_jaccard = Fraction(str(threshold))
    tokenized = materialize(
        _with_trigrams_by_frequency(materialize(labels.select("label").distinct()))
    )

    # The overlap is at least ``min_jaccard`` of the larger size, and ``min_dice`` of the mean (hence the smaller) size.
    min_dice = 2 * min_jaccard / (1 + min_jaccard)
    larger = _keys(tokenized, min_jaccard, min_jaccard).toDF(
        "key", "larger", "larger_size", "larger_bits"
    )
    smaller = _keys(tokenized, min_dice, Fraction(1)).toDF(
        "key", "smaller", "smaller_size", "smaller_bits"
    )
    # Each bit that differs between the bitmaps implies a trigram present in only one of the labels.
    total_size = "larger_size + smaller_size"
    hamming_distance = "bit_count(larger_bits ^ smaller_bits)"
    candidates = (
        HotKeys(smaller, ["key"], labels_per_task)
        .join(smaller, larger.hint("merge"))
        .filter(_meets_threshold_sql("smaller_size", min_jaccard, "larger_size"))
        .filter(
            _meets_threshold_sql(
                f"{total_size} - {hamming_distance}", min_dice, total_size
            )
        )
        .filter(
            "smaller_size < larger_size OR (smaller_size = larger_size AND smaller < larger)"
        )
        .select("larger", "smaller", "larger_size", "smaller_size")
        .distinct()
    )
    intersection_size = F.expr(
        f"size(array_intersect({_trigrams('larger')}, {_trigrams('smaller')}))"
    )
    return (
        evaluate_once(candidates, "shared", intersection_size)
        .withColumn("either", F.expr("larger_size + smaller_size - shared"))
        .filter(_meets_threshold_sql("shared", min_jaccard, "either"))
        .selectExpr(
            "least(larger, smaller) AS label_a",
            "greatest(larger, smaller) AS label_b",
            "shared / either AS similarity",
        )
    )


def _trigrams(label: str) -> str:
    return f"array_distinct(regexp_extract_all({label}, '(?s)(?=(...)).', 1))"


def _meets_threshold_sql(value: str | int, ratio: Fraction, total: str) -> str:
    """Build SQL for ``value >= ratio * total`` in integer arithmetic, so rounding cannot drop boundary pairs."""
    return f"({value}) * {ratio.denominator} >= ({total}) * {ratio.numerator}"


def _with_trigrams_by_frequency(labels: DataFrame) -> DataFrame:
    """Return each label with its trigrams (``grams``, rarest first), their count (``size``) and bitmap (``bits``)."""
    trigrams = labels.selectExpr("label", f"explode({_trigrams('label')}) AS gram")
    return (
        skew_join(
            trigrams, broadcast_if_small(trigrams.groupBy("gram").count()), ["gram"]
        )
        .groupBy("label")
        .agg(
            F.expr("sort_array(collect_list((count, gram))).gram AS grams"),
            F.expr("int(count(*)) AS size"),
            F.expr("bit_xor(shiftleft(1L, hash(gram) & 63)) AS bits"),
        )
    )


def _keys(
    tokenized: DataFrame, min_overlap: Fraction, min_size_ratio: Fraction
) -> DataFrame:
    """Generate the prefix-filter join keys for each label.

    A match must share ``min_overlap`` of the label's trigrams and be at least ``min_size_ratio`` times its size.
    A label can have up to ``slack`` trigrams that its match lacks, so the first three shared trigrams are at
    positions ``i < j < k <= slack + 2``.
    """
    slack = f"int(size * {min_overlap.denominator - min_overlap.numerator} div {min_overlap.denominator})"
    labels = tokenized.selectExpr(
        "*", f"{slack} AS slack", f"explode(sequence(0, {slack})) AS i"
    )
    triple_keys = (
        labels.filter(_meets_threshold_sql(MAX_TRIPLE_KEYED, min_size_ratio, "size"))
        .selectExpr("*", "explode(sequence(i + 1, slack + 1)) AS j")
        .selectExpr("*", "explode(sequence(j + 1, slack + 2)) AS k")
        .selectExpr(
            "xxhash64(get(grams, i), get(grams, j), get(grams, k))",
            "label",
            "size",
            "bits",
        )
    )
    single_keys = labels.filter(f"size > {MAX_TRIPLE_KEYED}").selectExpr(
        "xxhash64(grams[i])", "label", "size", "bits"
    )
    return triple_keys.union(single_keys)
