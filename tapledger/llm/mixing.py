"""Temperature-based source mixing: rebalance each source's share of a token budget and sample documents to match."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftrightunsigned,
    sqrt,
    struct,
    try_divide,
    xxhash64,
)

from tapledger.errors import BadArgument
from tapledger.llm.columns import (
    WORD_PATTERN,
    join_as_struct,
    make_struct,
    unique_column_name,
    text_or_empty,
)
from tapledger.operators.scaling import (
    prepare_lookup,
    materialize,
    materialize_with_cleanup,
    union_by_name,
)

_BISECTION_STEPS = 50
_DEFAULT_SMOOTHING = 0.75


@dataclass(frozen=True)
class MixTarget:
    """Target size and source distribution of a mixture.

    ``budget`` is in tokens and defaults to the corpus size. ``entropy`` is the target entropy of the
    source weights, in bits; it defaults to three quarters of the way from the corpus entropy to that
    of uniform weights. ``max_epochs`` caps the passes over any source, even if the entropy target
    is then missed. ``seed`` controls the random sampling order.
    """

    budget: int | None = None
    entropy: float | None = None
    max_epochs: float = 4.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.max_epochs <= 0 or (self.budget or 0) < 0:
            raise BadArgument(
                "max_epochs must be positive, and budget must not be negative"
            )


@dataclass(frozen=True)
class SourceSizeHistogram:
    """Number of sources per token count. A corpus of T tokens has fewer than sqrt(2 T) distinct source sizes."""

    sources_by_size: Mapping[int, int]

    @property
    def tokens(self) -> int:
        return sum(size * n_sources for size, n_sources in self.sources_by_size.items())

    def normaliser(self, exponent: float) -> float:
        return math.fsum(
            n_sources * size**exponent
            for size, n_sources in self.sources_by_size.items()
        )

    def entropy(self, exponent: float) -> float:
        normaliser = self.normaliser(exponent)
        weights = (
            (size**exponent / normaliser, n_sources)
            for size, n_sources in self.sources_by_size.items()
        )
        return -math.fsum(
            n_sources * weight * math.log2(weight) for weight, n_sources in weights
        )

    def most_epochs(self, exponent: float, budget: int) -> float:
        """Return the number of epochs over the smallest source, which is the most upsampled."""
        return (
            budget
            * min(self.sources_by_size) ** (exponent - 1)
            / self.normaliser(exponent)
        )


def _bisect_boundary(
    predicate: Callable[[float], bool], start: float, end: float
) -> float:
    """Find the point closest to ``end`` where a monotonic (true, then false) predicate holds, or ``start`` if none."""
    if predicate(end):
        return end
    for _ in range(_BISECTION_STEPS):
        mid = (start + end) / 2
        start, end = (mid, end) if predicate(mid) else (start, mid)
    return start


def choose_exponent(
    sizes: SourceSizeHistogram, budget: int, target: MixTarget
) -> float:
    """Return the largest exponent in [0, 1] meeting the entropy target, raised if needed to respect ``max_epochs``."""
    if not sizes.tokens:
        return 1.0
    if budget > target.max_epochs * sizes.tokens:
        raise BadArgument(
            f"{sizes.tokens} tokens cannot fill a budget of {budget} in {target.max_epochs} epochs"
        )
    natural = sizes.entropy(1.0)
    uniform = sizes.entropy(0.0)
    entropy = (
        natural + _DEFAULT_SMOOTHING * (uniform - natural)
        if target.entropy is None
        else target.entropy
    )
    entropy_bound = _bisect_boundary(
        lambda exponent: sizes.entropy(exponent) >= entropy, 0.0, 1.0
    )
    epoch_bound = _bisect_boundary(
        lambda exponent: sizes.most_epochs(exponent, budget) <= target.max_epochs,
        1.0,
        0.0,
    )
    return max(entropy_bound, epoch_bound)


def word_count() -> Column:
    return regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long")


def _source_key() -> Column:
    return coalesce(concat(lit("="), col("source").cast("string")), lit("none"))


def _sampling_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", text_or_empty())


def _build_source_plans(doc_sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Compute each source's weight, token quota and block count (the square root of its document count)."""
    totals = doc_sizes.groupBy("source").agg(
        F.sum("tokens").alias("size"), count("*").alias("docs")
    )
    totals = materialize(totals.filter(col("size") > 0))
    sizes = SourceSizeHistogram(dict(totals.groupBy("size").count().collect()))
    budget = sizes.tokens if target.budget is None else target.budget
    exponent = choose_exponent(sizes, budget, target)
    weight = try_divide(F.pow("size", exponent), lit(sizes.normaliser(exponent)))
    return totals.select(
        "source",
        "size",
        ceil(sqrt("docs")).alias("blocks"),
        lit(exponent).alias("exponent"),
        weight.alias("weight"),
        F.round(weight * budget).cast("long").alias("quota"),
    )


def _tokens_before(window: WindowSpec) -> Column:
    return F.sum("tokens").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "tokens"
    )


def _build_block_schedule(
    doc_sizes: DataFrame, plans: DataFrame, seed: int
) -> DataFrame:
    """Return one row per sampled block and epoch, with its range of the source's quota and its sampling hash cutoff.

    Each epoch takes a source's blocks in a new random order until the quota is filled. Only the block that crosses
    the quota is evaluated per document. Both windows have about sqrt(n) rows per partition for a source of n rows.
    """
    plans = prepare_lookup(plans)
    doc_blocks = doc_sizes.join(plans, "source").withColumn(
        "block", pmod("draw", "blocks")
    )
    blocks = doc_blocks.groupBy("source", "block", "size", "quota").agg(
        F.sum("tokens").alias("tokens")
    )
    last_epoch = expr("(quota - 1) DIV size").cast("int")
    sort_key = xxhash64(lit(seed), "source", "epoch", "block")
    epoch_window = Window.partitionBy("source", "epoch").orderBy(sort_key, "block")
    schedule = materialize(
        blocks.filter(col("quota") > 0)
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("spent", col("epoch") * col("size") + _tokens_before(epoch_window))
        .filter(col("spent") <= col("quota"))
        .withColumnRenamed("tokens", "length")
        .drop("size")
    )

    fits_quota = col("spent") + col("length") <= col("quota")
    boundary_blocks = schedule.filter(~fits_quota).withColumn(
        "length", col("quota") - col("spent")
    )
    truncated_blocks = (
        doc_blocks.select("source", "block", "draw", "tokens")
        .join(prepare_lookup(boundary_blocks), ["source", "block"])
        .groupBy(*boundary_blocks.columns, "draw")
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn(
            "middle",
            _tokens_before(Window.partitionBy("source").orderBy("draw"))
            + col("tokens") / 2,
        )
        .filter(col("middle") <= col("length"))
        .groupBy(*boundary_blocks.columns)
        .agg(F.max("draw").alias("last_draw"))
    )
    return (
        union_by_name(schedule.filter(fits_quota), truncated_blocks)
        .join(plans.drop("quota"), "source")
        .select(
            struct("source", "block").alias("block"),
            *("blocks", "weight", "exponent", "epoch", "last_draw"),
            (col("spent") / col("quota")).alias("begins"),
            (col("length") / col("quota")).alias("lasts"),
        )
    )


def mix_sources(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Sample documents to match the target mixture, returning one row each time a document is sampled.

    A ``source`` with share p of all ``tokens`` (word counts by default) gets a weight proportional to
    ``p ** exponent``, with one shared exponent found by bisection. Its quota (weight times budget) is met
    to within half a document, and no document repeats until all others in its source have been sampled.
    Adds the columns ``epoch`` (0 for the first pass), ``weight``, ``exponent`` and ``progress``
    (0 to 1). When sorted by progress, any contiguous range has about the same source weights.

    A null source is treated as a separate source. Null, empty and negative sizes count as 0; such documents
    are sampled with their blocks, unless the whole source has no tokens and hence no weight. Long texts are
    never truncated. Rows with the same id and text are sampled or dropped together, as one larger document.
    Empty input gives empty output. Input columns with the same names as added columns are overwritten.
    """
    token_count = greatest(
        (word_count() if tokens is None else tokens).cast("long"), lit(0)
    )
    doc_hash = _sampling_hash(target.seed)

    def build_schedule() -> DataFrame:
        doc_sizes = materialize(
            docs.select(
                _source_key().alias("source"),
                doc_hash.alias("draw"),
                token_count.alias("tokens"),
            )
        )
        return _build_block_schedule(
            doc_sizes, _build_source_plans(doc_sizes, target), target.seed
        )

    schedule = materialize_with_cleanup(docs.sparkSession, build_schedule)
    temp_cols = [unique_column_name(docs, prefix) for prefix in ("plan", "reading")]
    plan, schedule_entry = map(col, temp_cols)
    with_plan = join_as_struct(
        docs,
        _source_key(),
        schedule.select("block.source", "blocks").distinct(),
        temp_cols[0],
        "inner",
    )
    block_key = make_struct(source=_source_key(), block=pmod(doc_hash, plan["blocks"]))
    with_schedule = join_as_struct(
        with_plan, block_key, schedule, temp_cols[1], "inner"
    )
    position_in_block = (
        shiftrightunsigned(xxhash64(doc_hash, schedule_entry["epoch"]), 11) / 2.0**53
    )
    new_columns = {
        name: schedule_entry[name] for name in ("epoch", "weight", "exponent")
    }
    new_columns["progress"] = (
        schedule_entry["begins"] + schedule_entry["lasts"] * position_in_block
    )
    is_sampled = schedule_entry["last_draw"].isNull() | (
        doc_hash <= schedule_entry["last_draw"]
    )
    return with_schedule.filter(is_sampled).withColumns(new_columns).drop(*temp_cols)


def mix_sources_sorted(
    docs: DataFrame, target: MixTarget = MixTarget(), tokens: Column | None = None
) -> DataFrame:
    """Return the rows of :func:`mix_sources` sorted by progress, with only the input columns, unchanged."""
    token_count = word_count() if tokens is None else tokens
    packed = docs.select(
        "doc_id",
        "text",
        "source",
        token_count.alias("tokens"),
        struct("*").alias("row"),
    )
    return (
        mix_sources(packed, target, col("tokens")).orderBy("progress").select("row.*")
    )
