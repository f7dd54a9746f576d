"""Statistical tests for whether a token encodes random bytes.

The encoding is inferred as the smallest alphabet containing all of the token's symbols. In a random token, symbols
are uniform over that alphabet and independent of their neighbours. Fisher's method combines the tests into one
statistic. Its asymptotic distribution does not hold for short tokens, so the null distribution is estimated from
decoys: synthetic non-secret strings of the same encoding and length. A log-normal distribution is fitted to the
lower (more random) half of the decoy statistics, which allows p-values far below ``1 / DECOY_COUNT``.
"""

import math
import random
from functools import cache
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

import numpy as np

# The alphabets of common encodings, smallest first.
ALPHABETS = {
    "hex": digits + "abcdef",
    "upper hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper base36": digits + ascii_uppercase,
    "base62": digits + ascii_letters,
    "base64": digits + ascii_letters + "+/",
    "base64url": digits + ascii_letters + "-_",
}

# Lower bound of each token length class. Decoys are generated at these lengths.
LENGTH_CLASSES = (20, 24, 32, 48, 96)

DECOY_COUNT = 5000

# Common words in identifiers, file names and slugs, used to generate decoys.
_DECOY_WORDS = """
    account address admin application article backup buffer build cache category check client column common config
    connection content context count create customer data default delete detail document download element error event
    export factory field file filter find for format from get group handler header home image index input internal
    item job key language list load manager message method model module name network new node number object of order
    output page parse path player product profile project query read release report request resource response result
    search server service session set size source state status stream string system table test the thread time to type
    update user value version view window with write zone
""".split()


class NullDistribution(NamedTuple):
    """Median and lower-half spread of the decoys' log ``fisher_statistic`` at each of ``LENGTH_CLASSES``."""

    medians: np.ndarray
    spreads: np.ndarray

    def p_value(self, statistic: float, length: int) -> float:
        """Return the probability that a non-secret string of ``length`` scores at most ``statistic``. Never zero.

        Parameters are interpolated between the decoy lengths. Beyond the longest, the p-value is conservative.
        """
        median, spread = (
            np.interp(math.log(length), np.log(LENGTH_CLASSES), params)
            for params in self
        )
        z_score = (median - math.log(max(statistic, 1e-300))) / spread
        return max(0.5 * math.erfc(z_score / math.sqrt(2)), 1e-300)


def infer_encoding(token: str) -> str | None:
    symbols = set(token)
    return next(
        (name for name, alphabet in ALPHABETS.items() if symbols.issubset(alphabet)),
        None,
    )


def length_class(token: str) -> int:
    return max(length for length in LENGTH_CLASSES if length <= len(token))


def run_randomness_tests(tokens: list[str], encoding: str) -> dict[str, np.ndarray]:
    """Return each test's p-values for equal-length tokens. Small values are evidence against randomness."""
    alphabet = ALPHABETS[encoding]
    code_lookup = np.zeros(128, np.int64)
    code_lookup[list(alphabet.encode())] = range(len(alphabet))
    codes = code_lookup[np.frombuffer("".join(tokens).encode(), np.uint8)].reshape(
        len(tokens), -1
    )
    _, class_ids, class_sizes = np.unique(
        list(map(_character_class, alphabet)), return_inverse=True, return_counts=True
    )
    return {
        "symbol uniformity": _chi_squared_test(
            codes, np.full(len(alphabet), 1 / len(alphabet))
        ),
        "kind uniformity": _chi_squared_test(
            class_ids[codes], class_sizes / len(alphabet)
        ),
        "runs": _runs_test(codes >= len(alphabet) / 2),
        "serial correlation": _serial_correlation_test(codes, len(alphabet)),
    }


def fisher_statistic(tokens: list[str], encoding: str) -> np.ndarray:
    """Combine the tests with Fisher's method. The statistic is about 8 for random tokens and higher for others."""
    return -2 * sum(
        np.log(np.maximum(p_values, 1e-300))
        for p_values in run_randomness_tests(tokens, encoding).values()
    )


@cache
def decoy_tails() -> dict[str, NullDistribution]:
    """Fit a null distribution for each encoding, using ``DECOY_COUNT`` decoys per length class."""
    rng = random.Random(0)
    tails = {}
    for encoding in ALPHABETS:
        text = _generate_decoy_text(encoding, rng)
        starts = [
            rng.randrange(len(text) - max(LENGTH_CLASSES)) for _ in range(DECOY_COUNT)
        ]
        decoys_by_length = (
            [text[start : start + length] for start in starts]
            for length in LENGTH_CLASSES
        )
        log_stats = np.sort(
            np.log([fisher_statistic(decoys, encoding) for decoys in decoys_by_length])
        )
        medians = np.median(log_stats, axis=1)
        lower_deviations = log_stats[:, : DECOY_COUNT // 2] - medians[:, None]
        tails[encoding] = NullDistribution(
            medians, np.sqrt((lower_deviations**2).mean(axis=1))
        )
    return tails


def _generate_decoy_text(encoding: str, rng: random.Random) -> str:
    """Generate identifier-like text from words and occasional numbers, using the encoding's alphabet."""
    alphabet = ALPHABETS[encoding]
    words = rng.choices(_DECOY_WORDS, k=10 * DECOY_COUNT)
    words = [
        word if rng.random() < 0.85 else str(rng.randrange(2030)) for word in words
    ]
    if len(alphabet) >= 62:
        text = "".join(
            word.title() + rng.choice(["", *alphabet[62:]]) for word in words
        )
    else:
        text = " ".join(words).encode().hex() if len(alphabet) == 16 else "".join(words)
        text = text.upper() if alphabet.isupper() else text
    return "".join(symbol for symbol in text if symbol in alphabet)


def _character_class(symbol: str) -> int:
    """Classify a symbol as an upper- or lower-case vowel or consonant, or as a non-letter.

    Short tokens have enough symbols to populate these bins, whereas per-symbol bins are sparse.
    """
    return (
        2 * symbol.isupper() + (symbol.lower() in "aeiou") if symbol.isalpha() else -1
    )


def _chi_squared_test(bin_ids: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Return p-values for Pearson's chi-squared test, using the Wilson-Hilferty approximation."""
    n_tokens, length = bin_ids.shape
    offset_bin_ids = bin_ids + len(probs) * np.arange(n_tokens)[:, None]
    counts = np.bincount(
        offset_bin_ids.ravel(), minlength=n_tokens * len(probs)
    ).reshape(n_tokens, -1)
    dof = len(probs) - 1
    reduced_chi2 = ((counts - length * probs) ** 2 / (length * probs)).sum(axis=1) / dof
    variance = 2 / (9 * dof)
    return _normal_upper_tail(
        (np.cbrt(reduced_chi2) - 1 + variance) / math.sqrt(variance)
    )


def _runs_test(is_upper_half: np.ndarray) -> np.ndarray:
    """Apply a two-sided runs test to the alphabet's halves. Random symbols switch halves with probability 0.5."""
    n_pairs = is_upper_half.shape[1] - 1
    transitions = (is_upper_half[:, 1:] != is_upper_half[:, :-1]).sum(axis=1)
    return 2 * _normal_upper_tail(
        np.abs(transitions - n_pairs / 2) / math.sqrt(n_pairs / 4)
    )


def _serial_correlation_test(codes: np.ndarray, alphabet_size: int) -> np.ndarray:
    standardized = (codes - (alphabet_size - 1) / 2) / math.sqrt(
        (alphabet_size**2 - 1) / 12
    )
    products = standardized[:, 1:] * standardized[:, :-1]
    return 2 * _normal_upper_tail(
        np.abs(products.sum(axis=1)) / math.sqrt(products.shape[1])
    )


def _normal_upper_tail(z_scores: np.ndarray) -> np.ndarray:
    return np.array(
        [0.5 * math.erfc(z_score / math.sqrt(2)) for z_score in z_scores.tolist()]
    )
