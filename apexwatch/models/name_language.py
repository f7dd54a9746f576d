"""A character bigram model trained on popular names that detects machine-generated names by their surprisal."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from apexwatch.operators.common import filter_non_empty

# Letters, digits and the hyphen; '?' replaces any other character; '^' marks the start and end of a label.
SYMBOLS = "abcdefghijklmnopqrstuvwxyz0123456789-?^"


def popular_labels(ranking: DataFrame) -> DataFrame:
    """Return the distinct, lowercased first labels of the ranked apexes."""
    return (
        filter_non_empty(ranking, "apex")
        .selectExpr("lower(substring_index(apex, '.', 1)) AS label")
        .distinct()
    )


def _extract_bigrams(labels: DataFrame) -> DataFrame:
    encoded = labels.selectExpr(
        "*", "binary('^' || regexp_replace(label, '[^a-z0-9-]', '?') || '^') AS symbols"
    )
    with_offsets = encoded.selectExpr(
        "*", "explode(sequence(1, length(symbols) - 1)) AS place"
    )
    return with_offsets.selectExpr(
        *labels.columns, "string(substr(symbols, place, 2)) AS pair"
    )


def train(labels: DataFrame) -> DataFrame:
    """Compute the surprisal (``bits``) of every bigram (``pair``), using add-one smoothing.

    The model has one row per bigram of the fixed alphabet, regardless of the training data.
    """
    alphabet = F.explode(F.split(F.lit(SYMBOLS), ""))
    first_symbols = labels.sparkSession.range(0, 1, 1, 1).select(
        alphabet.alias("first")
    )
    all_bigrams = first_symbols.withColumn("second", alphabet).selectExpr(
        "first || second AS pair"
    )
    counts = (
        _extract_bigrams(labels)
        .select("pair")
        .union(all_bigrams)
        .groupBy("pair")
        .count()
    )
    return counts.selectExpr(
        "pair", "-log2(count / sum(count) OVER (PARTITION BY left(pair, 1))) AS bits"
    )


def score(labels: DataFrame, training_labels: DataFrame) -> DataFrame:
    """Score each distinct non-empty ``label`` by mean surprisal in bits, and flag those in the training set."""
    flagged_training = training_labels.withColumn("in_training", F.lit(True))
    to_score = (
        filter_non_empty(labels.select("label"), "label")
        .distinct()
        .join(flagged_training, "label", "left")
    )
    return (
        _extract_bigrams(to_score)
        .join(F.broadcast(train(training_labels)), "pair")
        .groupBy("label")
        .agg(
            F.expr("avg(bits) AS surprise"),
            F.expr("count(in_training) > 0 AS in_training"),
        )
    )
