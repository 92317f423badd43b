"""Column expressions for words and hashed word shingles."""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row however often it is referenced."""
    return F.transform(F.array(value), func)[0]


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    # ``lower`` is much faster and gives the same result on ASCII-only text.
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def word_hashes(text: Column, separators: str = ASCII_WHITESPACE_PATTERN) -> Column:
    """Return the 64-bit hash of each word, in order."""
    return F.transform(
        F.array_remove(F.split(text, separators), ""), lambda word: F.xxhash64(word)
    )


def shingle_hashes(text: Column, shingle_size: int) -> Column:
    """Return the 64-bit hash of each word shingle of the ASCII-lowercased text, in order.

    A text with fewer than ``shingle_size`` words yields one shingle, or none if it has no words.
    """
    if shingle_size < 1:
        raise ValueError("a shingle needs at least one word")

    def build_shingles(hashes: Column) -> Column:
        num_words = F.size(hashes)
        shingles = F.transform(
            F.sequence(F.lit(0), num_words - shingle_size),
            lambda start: F.xxhash64(
                *(F.get(hashes, start + i) for i in range(shingle_size))
            ),
        )
        single_shingle = F.array(F.xxhash64(hashes))
        return (
            F.when(num_words >= shingle_size, shingles)
            .when(num_words > 0, single_shingle)
            .otherwise(hashes)
        )

    return bind_once(word_hashes(bind_once(text, lower_ascii)), build_shingles)
