"""Data mixing with per-source target weights that change over the course of training.

Training progress runs from 0 to 1, and each source has a weight schedule over it. The integral of
the schedule determines the source's share of the budget, and the running integral is its cumulative
demand. Each source's documents are read in hash order, repeated every epoch. Inverting the demand
curve at a document's offset in that stream gives the progress at which it is scheduled.

Sizes are measured in words delimited by ASCII whitespace. Documents are never split, so a source
misses its target by at most half a document. A null source is treated as a regular source.
Null and empty texts have size 0 and are never sampled. Rows with the same id, source and text are
sampled together, as if they were one longer document.

Sources, schedules and targets are DataFrames, so mixing scales to one source per web host.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    least,
    lit,
    md5,
    posexplode,
    regexp_count,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DoubleType, StructType

from barmart.functions.vectors import to_matrix
from barmart.llm.arrays import expand_counts, to_list_array
from barmart.llm.frames import (
    TEXTS_PER_SHARD,
    pack_rows,
    stored,
    unpack_rows,
    with_cumulative_offset,
)
from barmart.operators.skew import salted_join
from barmart.runtime import create_local_df

_WEIGHTS_TYPE = ArrayType(DoubleType())
_PLAN_SCHEMA = """key string, size long, count long, source_size long, target double,
    positions array<long>"""


def _deterministic_sum(values: Column) -> Column:
    """Sum doubles as decimals, so the result is order-independent and reproducible."""
    return coalesce(F.sum(values.cast("decimal(38, 18)")).cast("double"), lit(0.0))


def allocate_capped_shares(df: DataFrame, budget: float) -> DataFrame:
    """Add each row's ``share`` of ``budget``, proportional to its ``weight`` and up to its ``cap``.

    Any excess over a cap is redistributed to the other rows by weight. Each pass over ``df``
    raises the share per unit of weight using that excess, until no more rows reach their cap.
    """
    weight, cap = col("weight"), col("cap")
    share_per_weight, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * share_per_weight > cap
        num_capped, capped_total, uncapped_weight = df.agg(
            count_if(is_capped),
            _deterministic_sum(when(is_capped, cap)),
            _deterministic_sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return df.withColumn("share", least(cap, weight * share_per_weight))
        share_per_weight = max(
            share_per_weight, (budget - capped_total) / uncapped_weight
        )
        prev_num_capped = num_capped


class DemandCurve:
    """Per-source demand in words per unit of progress, linear between evenly spaced knots."""

    def __init__(self, rates: np.ndarray):
        self._rates = rates
        self._step = 1 / (rates.shape[1] - 1)
        segment_areas = (rates[:, 1:] + rates[:, :-1]) * self._step / 2
        self._by_knot = np.pad(np.cumsum(segment_areas, axis=1), ((0, 0), (1, 0)))

    def progress_at(self, sources: np.ndarray, word_counts: np.ndarray) -> np.ndarray:
        """Return the progress where each source's demand totals ``word_counts`` (must be > 0)."""
        segment = (self._by_knot[sources, 1:-1] < word_counts[:, None]).sum(axis=1)
        remaining = word_counts - self._by_knot[sources, segment]
        rate = self._rates[sources, segment]
        slope = (self._rates[sources, segment + 1] - rate) / self._step
        final_rate = np.sqrt(np.maximum(rate * rate + 2 * slope * remaining, 0))
        return segment * self._step + 2 * remaining / (rate + final_rate)

    def words_by(self, progress: np.ndarray) -> np.ndarray:
        """Return the cumulative demand in words across all sources at each ``progress`` value."""
        rates = self._rates.sum(axis=0)
        cumulative_words = self._by_knot.sum(axis=0)
        segment = np.minimum(progress / self._step, len(rates) - 2).astype(np.int64)
        elapsed = progress - segment * self._step
        slope = np.diff(rates)[segment] / self._step
        return (
            cumulative_words[segment] + (rates[segment] + slope * elapsed / 2) * elapsed
        )


def _row_key(seed: int) -> Column:
    """Return a seeded hash that identifies a row and orders it pseudo-randomly in its source."""
    return md5(to_json(struct(lit(seed), "doc_id", "source", xxhash64("text"))))


@dataclass(frozen=True)
class Curriculum:
    """Documents with the training positions assigned by `SizedCorpus.plan`."""

    docs: DataFrame
    plan: DataFrame
    seed: int

    def _planned(self) -> DataFrame:
        packed = pack_rows(
            self.docs, key=_row_key(self.seed), origin=spark_partition_id()
        )
        return salted_join(
            packed,
            self.plan,
            ["key"],
            ["origin"],
            "inner",
            TEXTS_PER_SHARD,
            counts=self.plan,
        )

    def accounts(self) -> DataFrame:
        """Add ``size``, ``source_size``, ``target``, ``taken`` and ``positions`` to each row."""
        return unpack_rows(
            self._planned(),
            size="size",
            source_size="source_size",
            target="target",
            taken="size * size(positions)",
            positions="positions",
        )

    def sequence(self, annotate: bool = True) -> DataFrame:
        """Return the training sequence, one row per document occurrence, range-sorted by position.

        With ``annotate``, adds the zero-based ``epoch`` and the ``position``: the approximate
        number of training words before the document's midpoint.
        """
        occurrences = self._planned().selectExpr(
            "*", "posexplode(positions) AS (epoch, position)"
        )
        extra_exprs = {"epoch": "epoch", "position": "position"} if annotate else {}
        return unpack_rows(
            occurrences.orderBy("position", "key", "epoch"), **extra_exprs
        )


class SizedCorpus:
    """Documents (``doc_id``, ``source``, ``text``) with word counts computed once for all mixes."""

    def __init__(self, docs: DataFrame, seed: int = 0):
        word_count = regexp_count(coalesce("text", lit("")), lit(r"[^\x20\x09-\x0D]+"))
        doc_sizes = docs.select(
            _row_key(seed).alias("key"), "source", word_count.cast("long").alias("size")
        )
        self._docs, self._seed = docs, seed
        self._units = stored(
            doc_sizes.groupBy(*doc_sizes.columns)
            .count()
            .selectExpr("*", "size * count AS words")
        )
        self.sources = stored(
            self._units.groupBy("source").agg(
                F.sum("words").alias("source_size"), count("*").alias("count")
            )
        )
        """Word count (``source_size``) and distinct row ``count`` per ``source``."""

    def plan(
        self,
        schedules: Mapping[str | None, Sequence[float]] | DataFrame,
        budget: float,
        max_epochs: float = 1.0,
    ) -> Curriculum:
        """Schedule ``budget`` words over training, using each source at most ``max_epochs`` times.

        A schedule lists a source's weights at evenly spaced points from the start of training to
        its end. All must have the same length, at least two. Sources without one are excluded. For
        many schedules, prefer a DataFrame with ``source`` and ``weights`` columns.
        """
        schedules = self._schedule_table(schedules)
        num_knots = _validate_and_count_knots(schedules)
        targets = stored(self._targets(schedules, num_knots, budget, max_epochs))
        total_demand = _aggregate_demand(targets, num_knots)

        def assign_positions(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (_assign_positions(batch, total_demand) for batch in batches)

        plan = self._supply(targets).mapInArrow(assign_positions, _PLAN_SCHEMA)
        return Curriculum(self._docs, stored(plan), self._seed)

    def _schedule_table(self, schedules: Mapping | DataFrame) -> DataFrame:
        schema = StructType([self.sources.schema["source"]]).add(
            "weights", _WEIGHTS_TYPE
        )
        if isinstance(schedules, Mapping):
            return create_local_df(self._docs.sparkSession, schedules.items(), schema)
        return schedules.to(schema)

    def _targets(
        self, schedules: DataFrame, num_knots: int, budget: float, max_epochs: float
    ) -> DataFrame:
        """Compute each source's ``target`` and the scaled schedule ``rates`` integrating to it."""
        integral_sql = f"""(aggregate(weights, 0D, (total, own) -> total + own)
                          - (weights[0] + weights[{num_knots - 1}]) / 2) / {num_knots - 1}"""
        weighted_sources = stored(
            self.sources.join(
                schedules.toDF("name", "weights"), expr("source <=> name"), "left"
            )
            .withColumn(
                "weights", expr(f"coalesce(weights, array_repeat(0D, {num_knots}))")
            )
            .withColumn("weight", expr(integral_sql))
            .withColumn("cap", col("source_size") * float(max_epochs))
        )
        rates_sql = "transform(weights, own -> own * coalesce(try_divide(share, weight), 0D)) AS rates"
        return allocate_capped_shares(weighted_sources, budget).selectExpr(
            "source", "source_size", "share AS target", rates_sql
        )

    def _supply(self, targets: DataFrame) -> DataFrame:
        """Join documents to source targets and add ``before``, the word offset in the source."""
        doc_offsets = with_cumulative_offset(self._units, ["source", "key"], "words")
        source_offsets = with_cumulative_offset(
            targets, ["source"], "source_size"
        ).toDF(*targets.columns, "start")
        # Wrap the join key in a struct so that null sources also match.
        doc_offsets, source_offsets, counts = (
            df.withColumn("source", struct("source"))
            for df in (doc_offsets, source_offsets, self.sources)
        )
        joined = salted_join(
            doc_offsets, source_offsets, ["source"], ["key"], counts=counts
        )
        return joined.withColumn("before", expr("offset - start")).drop("source")


def _validate_and_count_knots(schedules: DataFrame) -> int:
    """Validate ``schedules`` and return the number of weights per schedule."""
    valid_weights_sql = (
        "forall(weights, own -> own >= 0 AND own < double('infinity')) IS TRUE"
    )
    num_knots, is_valid = schedules.selectExpr(
        "max(array_size(weights))",
        f"""every({valid_weights_sql}) AND min(array_size(weights)) = greatest(max(array_size(weights)), 2)
            AND count(*) = count(DISTINCT struct(source))""",
    ).first()
    if is_valid is False:
        raise ValueError(
            "Schedules need different sources and equally many weights: two or more, all finite "
            "and none negative."
        )
    return num_knots or 2


def _aggregate_demand(targets: DataFrame, num_knots: int) -> DemandCurve:
    """Sum the rates of all sources into a single demand curve."""
    by_knot = targets.select(posexplode("rates").alias("knot", "rate")).groupBy("knot")
    totals = dict(by_knot.agg(_deterministic_sum(col("rate"))).collect())
    return DemandCurve(np.array([[totals.get(knot, 0.0) for knot in range(num_knots)]]))


def _assign_positions(
    batch: pa.RecordBatch, total_demand: DemandCurve
) -> pa.RecordBatch:
    """Assign a position for each epoch where a document's midpoint is within its source target."""
    source_size, target, offset, word_counts = (
        batch[name].to_numpy() for name in ("source_size", "target", "before", "words")
    )
    midpoint = offset + word_counts / 2
    num_epochs = np.ceil((target - midpoint) / np.maximum(source_size, 1)).astype(
        np.int64
    )
    num_epochs = np.where(word_counts > 0, np.maximum(num_epochs, 0), 0)
    row, epoch = expand_counts(num_epochs)
    progress = DemandCurve(to_matrix(batch["rates"])).progress_at(
        row, midpoint[row] + epoch * source_size[row]
    )
    positions = to_list_array(
        np.rint(total_demand.words_by(progress)).astype(np.int64), num_epochs
    )
    projected = batch.select(["key", "size", "count", "source_size", "target"])
    return projected.append_column("positions", positions)
