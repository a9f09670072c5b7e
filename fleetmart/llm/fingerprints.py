"""Additive document fingerprints: a homomorphic hash of the multiset of a text's paragraphs.

Each paragraph is hashed to a vector of `LANES` integers, and the vectors are summed modulo 2**32. The result
is order-independent, and a paragraph can be added or removed without reading the others. See Clarke
et al., "Incremental multiset hash functions" (2003). The integers are small, odd and centred on zero,
so the sum is also a random projection, and the angle between two fingerprints estimates paragraph overlap.
The hash protects against accidental collisions, not deliberate forgery.

A paragraph is a non-empty line, with no normalization. Functions that do not take a DataFrame accept and
return SQL expressions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetmart.functions.expressions import quoted
from fleetmart.llm.corpus import let

LANES = 128


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add or replace the integer array column `fingerprint`, without a shuffle.

    Texts with the same multiset of paragraphs get the same fingerprint. Null and empty texts get all zeros, and
    runtime is linear in text length. No other column is read or changed, and empty input produces empty output.
    """
    return docs.withColumn("fingerprint", F.expr(multiset_hash(paragraphs("text"))))


def with_revised_fingerprint(
    docs: DataFrame, revision_col: str, output_col: str = "revised_fingerprint"
) -> DataFrame:
    """Add or replace `output_col` with the fingerprint of `revision_col`, computed incrementally from that of `text`.

    Only paragraphs that differ from the one at the same position are hashed. A null revision is treated as empty.
    """

    def diff_paragraphs(left: str, right: str) -> str:
        return f"filter({left}, (paragraph, place) -> NOT paragraph <=> get({right}, place))"

    revised = inserted(
        subtract_paragraphs("fingerprint", diff_paragraphs("_old", "_new")),
        diff_paragraphs("_new", "_old"),
    )
    return docs.withColumn(
        output_col,
        F.expr(
            let(
                "_old",
                paragraphs("text"),
                let("_new", paragraphs(quoted(revision_col)), revised),
            )
        ),
    )


def paragraphs(text: str) -> str:
    """Split a text into paragraphs, returning an empty array for null."""
    return f"array_remove(split(coalesce({text}, ''), '\\n'), '')"


def multiset_hash(items: str) -> str:
    """Compute the fingerprint of an array of strings."""
    lane_sum = "aggregate(digests, 0L, (total, digest) -> total + (shiftright(xxhash64(lane, digest), 52) | 1))"
    lanes = f"transform(sequence(1, {LANES}), lane -> {_wrap_to_int32(lane_sum)})"
    return let("digests", f"transform({items}, item -> unhex(sha2(item, 256)))", lanes)


def inserted(fingerprint: str, items: str) -> str:
    """Return the fingerprint after adding an array of paragraphs."""
    return f"zip_with({fingerprint}, {multiset_hash(items)}, (a, b) -> {_wrap_to_int32('bigint(a) + b')})"


def subtract_paragraphs(fingerprint: str, items: str) -> str:
    """Return the fingerprint after removing an array of paragraphs."""
    return f"zip_with({fingerprint}, {multiset_hash(items)}, (a, b) -> {_wrap_to_int32('bigint(a) - b')})"


def estimate_cosine_similarity(first: str, second: str) -> str:
    """Estimate the cosine similarity of two texts' paragraph counts from their fingerprints, to within about 0.1.

    The result is clamped to [0, 1]. Equal fingerprints score exactly 1, and an empty text scores 0 against
    any non-empty text.
    """

    def dot_product(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (total, next) -> total + next)"

    cosine = f"try_divide({dot_product(first, second)}, sqrt({dot_product(first, first)} * {dot_product(second, second)}))"
    return f"if({first} = {second}, 1D, least(greatest({cosine}, 0D), 1D))"


def as_hex(fingerprint: str) -> str:
    """Format a fingerprint as a string with eight lowercase hex digits per lane."""
    return f"lower(array_join(transform({fingerprint}, lane -> lpad(hex(lane & {2**32 - 1}), 8, '0')), ''))"


def _wrap_to_int32(value: str) -> str:
    """Wrap a 64-bit integer modulo 2**32 into a signed 32-bit integer."""
    return f"int(shiftright(shiftleft({value}, 32), 32))"
