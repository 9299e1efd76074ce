"""Order MinHash fingerprints, whose similarity decreases as the edit distance of two texts grows.

Implements Marçais et al. (Bioinformatics 2019) on word k-mers. Each k-mer is tagged with its
occurrence index to account for repetition. Each fingerprint slot selects the smallest few k-mers
under a random permutation, sorts them by text position and hashes the tuple. Two texts match in a
slot only if they have the same smallest k-mers in the same order.

The permutations are rotations of a single hash ring, with a different start point per slot. Every
slot still sees a uniformly random order, and a text is sorted twice instead of once per slot.
The implementation uses only built-in Spark functions.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    array_size,
    call_function,
    coalesce,
    col,
    get,
    greatest,
    lit,
    log2,
    lower,
    lpad,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from footfall.llm.documents import stored

KMER_WORDS = 2
TUPLE_SIZE = 2
NUM_SLOTS = 64

# Each k-mer is packed into a long: its hash in the high 32 bits and its position in the low 32.
_LOW_32_MASK = (1 << 32) - 1
_HIGH_32_MASK = ~_LOW_32_MASK


def order_minhash(
    text: Column,
    kmer_words: int = KMER_WORDS,
    tuple_size: int = TUPLE_SIZE,
    num_slots: int = NUM_SLOTS,
    separator: str = r"\s+",
) -> Column:
    """Fingerprint a full text of any length as an array of ``num_slots`` 32-bit hashes.

    A text with too few words forms one k-mer, so null, empty and blank texts share a fingerprint.
    For languages written without spaces, pass an empty ``separator`` to tokenize by character.
    """

    def hash_kmers(words: Column) -> Column:
        def pack_kmer(position: Column) -> Column:
            kmer_hash = xxhash64(
                *[get(words, position + offset) for offset in range(kmer_words)]
            )
            return kmer_hash.bitwiseAND(_HIGH_32_MASK).bitwiseOR(position)

        last_position = greatest(size(words) - kmer_words, lit(0))
        return sort_array(transform(sequence(lit(0), last_position), pack_kmer))

    def rehash_repeats(sorted_kmers: Column) -> Column:
        def rehash_if_repeat(kmer: Column, index: Column) -> Column:
            kmer_hash = kmer.bitwiseAND(_HIGH_32_MASK)
            is_repeat = get(sorted_kmers, index - 1) >= kmer_hash
            rehashed = xxhash64(
                kmer_hash, index - _count_below(sorted_kmers, kmer_hash)
            ).bitwiseAND(_HIGH_32_MASK)
            return when(
                is_repeat, rehashed.bitwiseOR(kmer.bitwiseAND(_LOW_32_MASK))
            ).otherwise(kmer)

        return sort_array(transform(sorted_kmers, rehash_if_repeat))

    def build_signature(ring: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            min_kmers = [
                ring[(start + offset) % size(ring)] for offset in range(tuple_size)
            ]
            position_keyed = [
                shiftleft(k, 32).bitwiseOR(shiftrightunsigned(k, 32)) for k in min_kmers
            ]
            in_text_order = sort_array(array(*position_keyed))
            return F.hash(
                transform(in_text_order, lambda kmer: kmer.bitwiseAND(_LOW_32_MASK))
            )

        start_points = [
            ((slot << 64) // num_slots - (1 << 63)) & _HIGH_32_MASK
            for slot in range(num_slots)
        ]
        start_indices = transform(
            lit(start_points), lambda point: _count_below(ring, point)
        )
        return transform(start_indices, hash_tuple)

    words = array_remove(split(coalesce(text, lit("")), separator), "")
    return _evaluate_once(
        _evaluate_once(_evaluate_once(words, hash_kmers), rehash_repeats),
        build_signature,
    )


def fingerprint_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching slots in two fingerprints (1 for identical texts)."""
    matches = F.filter(
        zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
    )
    return array_size(matches) / array_size(left)


def fingerprint_to_hex(fingerprint: Column | str) -> Column:
    """Format a fingerprint as a hex string with eight digits per slot."""
    hex_slots = transform(
        fingerprint, lambda slot: lpad(F.hex(slot.bitwiseAND(_LOW_32_MASK)), 8, "0")
    )
    return lower(array_join(hex_slots, ""))


def fingerprint_texts(df: DataFrame, **text_cols: str) -> DataFrame:
    """Replace text columns with fingerprints and materialize the result, one row per input row.

    Each keyword maps an output column, overwritten if it exists, to its source text column. By
    default ``text`` becomes ``fingerprint``. Other columns pass through unchanged, including nulls.
    """
    text_cols = text_cols or {"fingerprint": "text"}
    fingerprint_cols = {
        name: order_minhash(col(column)) for name, column in text_cols.items()
    }
    return stored(df.withColumns(fingerprint_cols).drop(*text_cols.values()))


def add_similarity(
    fingerprints: DataFrame, other_id_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, each row's similarity to the document referenced by ``other_id_col``.

    The value is null if no such document exists. Duplicate IDs resolve to the minimum fingerprint.
    """
    lookup_df = fingerprints.groupBy("doc_id").agg(
        F.min("fingerprint").alias("fingerprint")
    )
    keyed_df = fingerprints.select(
        struct("*").alias("row"), col(other_id_col).alias("doc_id")
    )
    # Materialize the lookup so Spark can split a skewed join when many rows reference one document.
    joined = keyed_df.join(stored(lookup_df), "doc_id", "left")
    scored_row = col("row").withField(
        output_col, fingerprint_similarity("row.fingerprint", "fingerprint")
    )
    return joined.select(scored_row.alias("row")).select("row.*")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. Inlined in a lambda, it is recomputed per element."""
    return transform(array(value), func)[0]


def _count_below(sorted_array: Column, bound: Column) -> Column:
    """Count the elements of a sorted array that are less than ``bound``, using binary search."""

    def advance(count: Column, bit: Column) -> Column:
        candidate = count + call_function("shiftleft", lit(1), bit)
        return when(get(sorted_array, candidate - 1) < bound, candidate).otherwise(
            count
        )

    top_bit = log2(size(sorted_array) + 0.5).cast("int")
    return aggregate(sequence(top_bit, lit(0)), lit(0), advance)
