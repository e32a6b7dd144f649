"""Model features: encoding, scaling, seeded stratified splits and folds.

Everything here is a column expression or an aggregate.  The only values that
reach the driver are model parameters: the categorical levels seen in
training (a few dozen strings) and the six means and deviations of the
scaler.  Ranks used for splits and folds are computed exactly without
gathering a label's rows into one task (see :func:`rank_within`).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

# Numeric model features, in feature order.
NUMERIC_FEATURES = ["avg_distance_to_poi_km", "min_distance_to_poi_km",
                    "poi_count_within_500m", "poi_count_within_1km", "year", "month_number"]

# One-hot encoded features, in feature order.
CATEGORICAL_FEATURES = ["season", "most_common_category", "city"]

# Risk labels in code order: high 0, low 1, medium 2 (alphabetical).
LABELS = ["high", "low", "medium"]

ROW_KEY = ["city", "zone_code", "year", "month_number"]


@dataclass
class Encoding:
    """Feature order and categorical levels, fixed from training rows."""

    levels: dict[str, list[str]]
    categorical: list[str] = field(default_factory=lambda: list(CATEGORICAL_FEATURES))
    numeric: list[str] = field(default_factory=lambda: list(NUMERIC_FEATURES))

    @property
    def names(self) -> list[str]:
        return self.numeric + [f"{c}_{v}" for c in self.categorical for v in self.levels[c]]

    def to_dict(self) -> dict:
        return {"levels": self.levels, "categorical": self.categorical, "numeric": self.numeric}

    @classmethod
    def from_dict(cls, d: dict) -> "Encoding":
        return cls(levels=d["levels"], categorical=d["categorical"], numeric=d["numeric"])


def usable_rows(model_table: DataFrame) -> DataFrame:
    """Model rows with every feature and the label present."""
    return model_table.dropna(subset=NUMERIC_FEATURES + CATEGORICAL_FEATURES + ["risk_label"])


def fit_encoding(train: DataFrame, categorical: list[str] | None = None) -> Encoding:
    """Levels of each categorical column in the training rows, sorted by code point."""
    cats = categorical if categorical is not None else list(CATEGORICAL_FEATURES)
    row = train.agg(*[F.collect_set(c).alias(c) for c in cats]).first()
    return Encoding(levels={c: sorted(row[c] or []) for c in cats}, categorical=cats)


def feature_array(enc: Encoding) -> Column:
    """Numeric values, then one 0/1 value per level; unseen levels give all zeros."""
    nums = [F.col(c).cast("double") for c in enc.numeric]
    hots = [F.when(F.col(c) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
            for c in enc.categorical for v in enc.levels[c]]
    return F.array(*nums, *hots)


def label_code(label: Column) -> Column:
    """high 0, low 1, medium 2; null for any other text."""
    return (F.array_position(F.array(*[F.lit(x) for x in LABELS]), label) - 1).cast("int")


def code_label(code: Column) -> Column:
    """Inverse of :func:`label_code`."""
    return F.element_at(F.array(*[F.lit(x) for x in LABELS]), code.cast("int") + 1)


def encode(df: DataFrame, enc: Encoding) -> DataFrame:
    """Adds ``features`` (array<double>) and ``label_code``."""
    return df.withColumn("features", feature_array(enc)).withColumn(
        "label_code", label_code(F.col("risk_label")))


@dataclass
class Scaler:
    """Means and population deviations of the numeric features (sd 0 -> 1)."""

    means: list[float]
    sds: list[float]


def fit_scaler(train: DataFrame, n_numeric: int = len(NUMERIC_FEATURES),
               features: str = "features") -> Scaler:
    """Training statistics of the first ``n_numeric`` feature values."""
    aggs = []
    for i in range(n_numeric):
        x = F.col(features)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    row = train.agg(*aggs).first()
    # Rounded to 12 significant digits: distributed sums differ in the last
    # bits from run to run, and the scaled features should not.
    means = [_sig(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(n_numeric)]
    sds = [_sig(row[f"s{i}"]) if row[f"s{i}"] else 1.0 for i in range(n_numeric)]
    return Scaler(means=means, sds=sds)


def _sig(v: float, digits: int = 12) -> float:
    return float(f"{float(v):.{digits}g}")


def scaled_array(scaler: Scaler, features: str = "features") -> Column:
    """Z-scored numeric values followed by the untouched one-hot values."""
    n = len(scaler.means)
    zs = [(F.col(features)[i] - F.lit(m)) / F.lit(s)
          for i, (m, s) in enumerate(zip(scaler.means, scaler.sds))]
    rest = F.slice(F.col(features), n + 1, F.size(F.col(features)) - n)
    return F.concat(F.array(*zs), rest)


def rank_within(df: DataFrame, by: list[str], order: list[Column | str],
                partitions: int | None = None) -> DataFrame:
    """Exact 1-based rank of every row within its ``by`` group under ``order``
    (which must be a total order), plus ``group_rows``.

    A window partitioned by a label would sort each label's rows in one task.
    Instead the rows are range-partitioned and sorted across many tasks; each
    partition counts its rows per group, a running sum over those small
    counts gives every partition's offset, and a row's rank is its offset
    plus its position in the partition.  The sorted rows are checkpointed so
    positions and counts come from the same materialisation."""
    spark = df.sparkSession
    n = partitions or max(1, spark.sparkContext.defaultParallelism)
    cols = [F.col(c) for c in by] + [F.col(c) if isinstance(c, str) else c for c in order]
    s = (df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
         .withColumn("_part", F.spark_partition_id())
         .withColumn("_pos", F.monotonically_increasing_id()
                     - F.shiftleft(F.spark_partition_id().cast("long"), 33))
         .checkpoint())
    counts = s.groupBy("_part", *by).agg(F.count(F.lit(1)).alias("_cnt"),
                                         F.min("_pos").alias("_first"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(*by)
    counts = counts.select("_part", *by, "_first",
                           F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
                           F.sum("_cnt").over(everything).alias("group_rows"))
    out = s.join(counts, ["_part", *by])
    return out.withColumn("rank", F.col("_offset") + F.col("_pos") - F.col("_first") + 1).drop(
        "_part", "_pos", "_first", "_offset")


def seeded_hash(keys: list[str], seed: int) -> Column:
    """A per-row pseudo-random order that depends only on the row key and seed."""
    return F.xxhash64(F.lit(seed), *[F.col(k) for k in keys])


def stratified_ranks(df: DataFrame, label: str = "risk_label", keys: list[str] | None = None,
                     seed: int = 42) -> DataFrame:
    """Seeded rank of every row within its label.  Ties are broken by the key,
    then by the rest of the row, as a zone that has two names repeats its key."""
    keys = keys or ROW_KEY
    rest = [c for c in df.columns if c not in (label, *keys)]
    return rank_within(df.withColumn("_h", seeded_hash(keys, seed)), [label],
                       ["_h", *keys, *rest]).drop("_h")


def stratified_split(df: DataFrame, test_share: float = 0.2, seed: int = 42,
                     label: str = "risk_label", keys: list[str] | None = None) -> DataFrame:
    """Adds ``is_test``: exactly round(test_share * n) rows per label (half up)."""
    r = stratified_ranks(df, label, keys, seed)
    k = F.floor(F.col("group_rows") * F.lit(test_share) + F.lit(0.5))
    return r.withColumn("is_test", F.col("rank") <= k).drop("rank", "group_rows")


def stratified_folds(df: DataFrame, folds: int = 5, seed: int = 42,
                     label: str = "risk_label", keys: list[str] | None = None) -> DataFrame:
    """Adds ``fold`` (0..folds-1); per label, fold sizes differ by at most one."""
    r = stratified_ranks(df, label, keys, seed)
    return r.withColumn("fold", F.pmod(F.col("rank") - 1, F.lit(folds)).cast("int")).drop(
        "rank", "group_rows")


def sample_rows(df: DataFrame, n: int = 500, seed: int = 42,
                keys: list[str] | None = None) -> DataFrame:
    """min(n, rows) distinct rows chosen by a seeded hash of the key: the same
    rows on every run whatever the partitioning (a distributed top-n)."""
    keys = keys or ROW_KEY
    return (df.withColumn("_h", seeded_hash(keys, seed)).orderBy("_h", *keys).limit(n)
            .drop("_h"))
