"""A homomorphic multiset hash of a text's paragraphs, with built-in functions only.

Every paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors, each lane
modulo a power of two (Bellare and Micciancio, 1997). So the order of paragraphs does not matter,
their multiplicity does, and one can be inserted or deleted without reading the others.

The first lanes take the bits of a SHA-256 digest and decide equality. To each of the others a
paragraph adds plus or minus one, which makes their cosine an estimate of that between the two
multisets. Fingerprints guard against accidents; they are too narrow to withstand an attacker.

A paragraph is a line that is not blank, without its line break.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_LANES, DIGEST_BITS = 8, 32
SIGN_LANES, SIGN_BITS = 128, 16

_LANE_BIT_WIDTHS = [DIGEST_BITS] * DIGEST_LANES + [SIGN_BITS] * SIGN_LANES


def with_fingerprints(
    docs: DataFrame, column: str = "text", name: str = "fingerprint"
) -> DataFrame:
    """Add the fingerprint of every whole text as an array of lanes, replacing any ``name``.

    A null, empty or blank text gets all zeros. Every row is returned, repeated ones too.
    """
    return docs.withColumn(name, fingerprint(F.col(column)))


def fingerprint(text: Column) -> Column:
    """The sum of the vectors of the paragraphs of ``text``."""
    lines = F.split(
        F.replace(F.coalesce(text, F.lit("")), F.lit("\r\n"), F.lit("\n")), "\n"
    )
    digests = F.transform(
        F.filter(lines, lambda line: line.rlike(r"\S")), _digest_words
    )
    zeros = F.array_repeat(F.lit(0).cast("long"), len(_LANE_BIT_WIDTHS))

    def added(sums: Column, words: Column) -> Column:
        def term(lane: Column) -> Column:
            word = F.get(words, DIGEST_LANES + lane.bitwiseAND(7))
            sign = 2 * F.getbit(word, F.shiftright(lane, 3)) - 1
            return F.when(lane < DIGEST_LANES, F.get(words, lane)).otherwise(sign)

        return F.transform(sums, lambda total, lane: total + term(lane))

    return _reduced(F.aggregate(digests, zeros, added))


def merge_fingerprints(first: Column, second: Column) -> Column:
    """The fingerprint of the paragraphs of both."""
    return _reduced(F.zip_with(first, second, lambda a, b: a + b))


def add_paragraphs(known: Column, paragraphs: Column) -> Column:
    """The fingerprint ``known`` after the text ``paragraphs`` is added anywhere."""
    return merge_fingerprints(known, fingerprint(paragraphs))


def remove_paragraphs(known: Column, paragraphs: Column) -> Column:
    """The fingerprint ``known`` after the text ``paragraphs`` is taken out."""
    return _reduced(F.zip_with(known, fingerprint(paragraphs), lambda a, b: a - b))


def aggregate_fingerprints(
    docs: DataFrame, *keys: str, name: str = "fingerprint"
) -> DataFrame:
    """Merge the fingerprints of each group, say to see that a copy of a source is complete.

    Lanes are summed before the shuffle, so a group may be of any size. Null is a key of its own.
    """
    lanes = ", ".join(
        f"bigint(pmod(sum(cast(lanes[{lane}] AS decimal(28))), {1 << bits}))"
        for lane, bits in enumerate(_LANE_BIT_WIDTHS)
    )
    rows = docs.select(F.struct(*keys).alias("key"), F.col(name).alias("lanes"))
    summed = rows.groupBy("key").agg(F.expr(f"array({lanes})").alias("lanes"))
    return summed.select("key.*", F.col("lanes").alias(name))


def fingerprint_similarity(first: Column, second: Column) -> Column:
    """1 for equal fingerprints. Otherwise the cosine of the multisets, give or take 0.1."""

    def signed(lane: Column) -> Column:
        half = 1 << SIGN_BITS - 1
        return (lane.bitwiseXOR(half) - half).cast("double")

    def dot(left: Column, right: Column) -> Column:
        signs = (
            F.slice(lanes, DIGEST_LANES + 1, SIGN_LANES) for lanes in (left, right)
        )
        products = F.zip_with(*signs, lambda a, b: signed(a) * signed(b))
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    cosine = F.try_divide(
        dot(first, second), F.sqrt(dot(first, first) * dot(second, second))
    )
    return F.when(first == second, 1.0).otherwise(
        F.least(F.greatest(cosine, F.lit(0.0)), F.lit(1.0))
    )


def fingerprint_to_hex(lanes: Column) -> Column:
    """A fingerprint as lowercase hexadecimal text of a fixed length."""

    def digits(value: Column, lane: Column) -> Column:
        width = F.when(lane < DIGEST_LANES, DIGEST_BITS // 4).otherwise(SIGN_BITS // 4)
        return F.lpad(F.hex(value), width, F.lit("0"))

    return F.lower(F.array_join(F.transform(lanes, digits), ""))


def _digest_words(paragraph: Column) -> Column:
    """The eight words of the paragraph's digest, then eight more whose bits are its signs."""

    def words(digest: Column) -> Column:
        size = DIGEST_BITS // 4
        parts = [F.substring(digest, 1 + size * no, size) for no in range(DIGEST_LANES)]
        signs = [F.xxhash64(F.lit(no), digest) for no in range(8)]
        return F.array(*(F.conv(part, 16, 10).cast("long") for part in parts), *signs)

    # The array of one element has the digest computed once.
    return F.transform(F.array(F.sha2(paragraph, 256)), words)[0]


def _reduced(lanes: Column) -> Column:
    def modulus(lane: Column) -> Column:
        return F.when(lane < DIGEST_LANES, 1 << DIGEST_BITS).otherwise(1 << SIGN_BITS)

    return F.transform(lanes, lambda value, lane: F.pmod(value, modulus(lane)))
