"""Validation folds and classification metrics over scored tables.

Scored tables hold a 0/1 `label` and a probability `p`, plus grouping keys.
All metrics are aggregates, so they are computed per group in one pass
without collecting rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from courtside.functions.metrics import metric_columns


def classification_metrics(scored: DataFrame, by: list[str] | None = None, p: str = "p",
                           label: str = "label") -> DataFrame:
    """n, accuracy (p >= 0.5 as positive), clipped natural-log loss and Brier score per group."""
    by = by or []
    return scored.groupBy(*by).agg(F.count(F.lit(1)).alias("n"), *metric_columns(label, p))


# Score buckets used to spread the exact AUC over many window partitions.
AUC_BUCKETS = 1024


def auc_of_counts() -> Column:
    """AUC from the ordered pairs `_num` and the class sizes `_P` and `_N`, whose product may exceed a long."""
    return F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_num") / F.col("_P").cast("double") / F.col("_N"))


def roc_auc(scored: DataFrame, by: list[str] | None = None, p: str = "p", label: str = "label",
            buckets: int = AUC_BUCKETS) -> DataFrame:
    """Exact area under the ROC curve per group, ties worth one half; null for a one-class group.

    Rows are first reduced to one row per (group, distinct score) with
    positive and negative counts (a partial aggregate, so a heavily repeated
    score costs nothing). Scores in [0, 1] are then split into `buckets`
    ranges: negatives below each score are the negatives of earlier buckets
    (a small cumulative table) plus the running count inside the score's
    bucket, so no window ever holds a whole group.
    """
    by = by or []
    per_score = scored.groupBy(*by, F.col(p).alias("_p")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    ).withColumn("_b", F.least(F.greatest(F.floor(F.col("_p") * buckets), F.lit(0)), F.lit(buckets - 1)).cast("int"))
    per_bucket = per_score.groupBy(*by, "_b").agg(F.sum("_neg").alias("_bneg"))
    offsets = per_bucket.withColumn(
        "_neg_before",
        F.coalesce(
            F.sum("_bneg").over(
                Window.partitionBy(*by).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_bneg")
    within = Window.partitionBy(*by, "_b").orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.join(offsets, [*by, "_b"]).withColumn(
        "_below", F.col("_neg_before") + F.coalesce(F.sum("_neg").over(within), F.lit(0))
    )
    agg = ranked.groupBy(*by).agg(
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2.0)).alias("_num"),
        F.sum("_pos").alias("_P"),
        F.sum("_neg").alias("_N"),
    )
    auc = auc_of_counts()
    return agg.select(*by, auc.cast("double").alias("auc"))


def roc_auc_by_season_and_pooled(scored: DataFrame, p: str = "p", label: str = "label") -> DataFrame:
    """AUC per season plus one pooled row with season null."""
    per = roc_auc(scored, ["season"], p, label)
    pooled = roc_auc(scored, None, p, label).select(F.lit(None).cast("int").alias("season"), "auc")
    return per.unionByName(pooled)


def binned_roc_auc(scored: DataFrame, p: str = "p", label: str = "label", bins: int = 10000) -> DataFrame:
    """Approximate pooled AUC from a histogram of `bins` score bins on [0, 1], and the exact row count.

    Pairs in different bins are ordered exactly; pairs sharing a bin count one
    half, so the error is at most half the share of positive-negative pairs
    that share a bin. Only `bins` rows ever reach a single task.
    """
    b = F.least(F.greatest(F.floor(F.col(p) * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    hist = scored.groupBy(b.alias("_b")).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) == 0).alias("_neg")
    )
    # At most `bins` rows: the running count over all bins is bounded.
    below = F.coalesce(
        F.sum("_neg").over(Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )
    agg = hist.withColumn("_below", below).agg(
        F.sum(F.col("_pos") * (F.col("_below") + F.col("_neg") / 2.0)).alias("_num"),
        F.sum("_pos").alias("_P"),
        F.sum("_neg").alias("_N"),
    )
    auc = auc_of_counts()
    return agg.select(auc.cast("double").alias("auc_approx"), (F.col("_P") + F.col("_N")).cast("bigint").alias("n"))


def walk_forward_folds(train: DataFrame, min_train_seasons: int = 5) -> DataFrame:
    """Season-by-season folds: each season after the first `min_train_seasons` present is validated
    on a model trained on all earlier present seasons.

    One row per (val_season, season <= val_season): role 'validate' or 'train'
    and the training rows of that season. Seasons are the distinct seasons
    present, whatever the calendar gaps; their count is bounded by the
    calendar, so the fold grid is small.
    """
    per_season = train.groupBy("season").agg(F.count(F.lit(1)).alias("n_rows"))
    ranked = per_season.withColumn("_k", F.row_number().over(Window.orderBy("season")))
    vals = ranked.where(F.col("_k") > min_train_seasons).select(F.col("season").alias("val_season"))
    grid = F.broadcast(vals).join(ranked, F.col("season") <= F.col("val_season"))
    return grid.select(
        F.col("val_season").cast("int").alias("val_season"),
        F.col("season").cast("int").alias("season"),
        F.when(F.col("season") == F.col("val_season"), "validate").otherwise("train").alias("role"),
        F.col("n_rows").cast("bigint").alias("n_rows"),
    )


def stratified_folds(train: DataFrame, key: list[str], k: int = 5, seed: int | None = 42,
                     label: str = "label") -> DataFrame:
    """Assign every row a fold in 0..k-1 so that, per label, fold sizes differ by at most one.

    With a seed, rows are shuffled by a hash of the seed and the row key
    (reproducible for the same seed and input) and dealt round-robin;
    without one, rows keep key order and folds are contiguous runs within
    each class.

    A row's position within its label is computed without a window over the
    whole label: rows are numbered within (label, bucket), where the bucket
    is a coarse, order-preserving prefix of the sort key (the top bits of
    the hash, or the first key column), and a small table of cumulative
    bucket sizes supplies each bucket's offset.
    """
    cols = [F.col(c) for c in key]
    if seed is None:
        order = cols
        bucket = F.col(key[0])
    else:
        h = F.xxhash64(F.lit(seed), *cols)
        order = [h, *cols]
        bucket = F.shiftright(h, 64 - _FOLD_BUCKET_BITS)
    tagged = train.withColumn("_bucket", bucket)
    sizes = tagged.groupBy(label, "_bucket").agg(F.count(F.lit(1)).alias("_size"))
    # At most 2 ** _FOLD_BUCKET_BITS rows per label when hashed; one per distinct leading key otherwise.
    before = Window.partitionBy(label).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        label, "_bucket",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(Window.partitionBy(label)).alias("_n"),
    )
    within = Window.partitionBy(label, "_bucket").orderBy(*order)
    pos = F.col("_offset") + F.row_number().over(within) - 1
    fold = F.floor(pos * k / F.col("_n")) if seed is None else pos % k
    # Only the hashed offsets have a fixed size bound; otherwise adaptive execution picks the join.
    ranked = tagged.join(offsets if seed is None else F.broadcast(offsets), [label, "_bucket"])
    return ranked.withColumn("fold", fold.cast("int")).drop("_bucket", "_offset", "_n").select(*train.columns, "fold")


# Hash buckets used to spread fold numbering: 2^6 = 64 ordered buckets.
_FOLD_BUCKET_BITS = 6
