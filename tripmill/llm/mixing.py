"""Mix sources to target weights by Poisson resampling, using only built-in Spark functions.

A source's sampling *rate* is the number of passes over it needed to reach its share of the mix. Each
of its documents is repeated a Poisson-distributed number of times with that mean. The count comes
from the inverse CDF at a hash of the document, so it is deterministic across runs and partitionings,
and raising a rate can only add copies.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.columns import restore_column_names, set_aside
from tripmill.operators.joins import join_lookup
from tripmill.runtime import checkpointed, create_small_dataframe

TEMPERATURE = 2.0
# Copies are generated in runs of this size, to spread heavily upsampled documents across tasks.
COPIES_PER_RUN = 64


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    temperature: float = TEMPERATURE,
) -> DataFrame:
    """Return each source's ``size``, ``share`` of the mix and sampling ``rate``.

    A document's size is its character count plus one for the end-of-document token. The mix is
    ``epochs`` times as large as ``docs``. By default, a source's weight is its size to the power
    ``1 / temperature``. If ``weights`` is given, unlisted sources get zero weight, and listed
    sources with no documents are ignored. Null is treated as a regular source.
    """
    if not all(0 <= value < math.inf for value in (epochs, *(weights or {}).values())):
        raise ValueError("weights and epochs must be finite and not negative")
    size = F.sum(F.coalesce(F.length("text"), F.lit(0)) + 1).alias("size")
    sources = docs.groupBy(F.col("source").cast("string").alias("source")).agg(size)
    if weights is None:
        sources = sources.withColumn("weight", F.pow("size", 1 / temperature))
    else:
        weights_df = create_small_dataframe(
            docs.sparkSession, weights.items(), "named string, weight double"
        )
        sources = sources.join(
            weights_df, F.col("source").eqNullSafe(F.col("named")), "left"
        )
    sources = checkpointed(sources.fillna({"weight": 0.0}))
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    # Round the total so that floating-point summation order cannot change the sample.
    share = F.col("weight") / float(f"{total_weight or 1:.12g}")
    rate = share * epochs * (total_size or 0) / F.col("size")
    return sources.select("source", "size", share.alias("share"), rate.alias("rate"))


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    epochs: float = 1.0,
    temperature: float = TEMPERATURE,
    seed: int = 0,
) -> DataFrame:
    """Resample and globally shuffle documents. See ``compute_sampling_rates`` for the arguments.

    Adds a zero-based ``copy`` index and the ``shuffle_key`` sort column, replacing existing columns
    with those names. A null text counts as empty and stays null. Duplicate rows each get the same
    number of copies. The result is empty if the input is empty or all its sources have zero weight.
    """
    docs = docs.drop("copy", "shuffle_key")
    rates = compute_sampling_rates(docs, weights, epochs, temperature)
    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct(F.col("source").cast("string").alias("source")).alias("key")
    doc_hash = F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw")
    keyed_docs = docs.select(*set_aside(docs), join_key, doc_hash)
    cdf_tables = rates.select(join_key, poisson_table(F.col("rate")).alias("table"))
    uniform = F.shiftrightunsigned("draw", 11) / float(1 << 53)
    n_copies = poisson_quantile(F.col("table"), uniform)
    docs_with_counts = (
        join_lookup(keyed_docs, cdf_tables, ["key"], "draw")
        .withColumn("n", n_copies)
        .drop("key", "table")
    )
    runs = docs_with_counts.withColumn(
        "run", F.expr(f"explode(if(n > 0, sequence(0, n - 1, {COPIES_PER_RUN}), NULL))")
    )
    if not rates.filter(F.col("rate") > COPIES_PER_RUN).isEmpty():
        later_runs = runs.filter("run > 0").repartition(
            _get_shuffle_partitions(docs), "draw", "run"
        )
        runs = runs.filter("run = 0").union(later_runs)
    copies = runs.withColumn(
        "copy", F.expr(f"explode(sequence(run, least(run + {COPIES_PER_RUN}, n) - 1))")
    )
    shuffle_key = F.xxhash64("draw", "copy").alias("shuffle_key")
    return copies.select(*restore_column_names(docs), "copy", shuffle_key).orderBy(
        "shuffle_key"
    )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def poisson_table(rate: Column) -> Column:
    """Build an unnormalized Poisson CDF table: the ``first`` count and ``cumulative`` masses.

    The table covers ten standard deviations on each side; the tail mass is below hash resolution.
    Masses are relative to the first to avoid underflow at large rates.
    """
    half_width = 10 * F.sqrt(rate) + 12
    min_count = F.greatest(F.floor(rate - half_width), F.lit(0))

    def accumulate_mass(acc: Column, count: Column) -> Column:
        mass = acc.mass * rate / count
        sums = F.array_append(acc.sums, F.element_at(acc.sums, -1) + mass)
        return F.struct(mass.alias("mass"), sums.alias("sums"))

    initial = F.struct(F.lit(1.0).alias("mass"), F.array(F.lit(1.0)).alias("sums"))
    masses = F.aggregate(
        F.sequence(min_count + 1, F.ceil(rate + half_width)), initial, accumulate_mass
    )
    return F.struct(min_count.alias("first"), masses.sums.alias("cumulative"))


def poisson_quantile(cdf_table: Column, probability: Column) -> Column:
    """Return the smallest count whose CDF exceeds ``probability``, which must be below 1."""
    threshold = probability * F.element_at(cdf_table.cumulative, -1)
    return cdf_table["first"] + F.size(
        F.filter(cdf_table.cumulative, lambda mass: mass <= threshold)
    )
