"""Evaluation of predictions, as aggregations over the scored rows.

Inputs are DataFrames with an actual label, a predicted label and/or a score;
nothing is collected except the final one-row or few-row results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerlens.operators.ranking import running_totals


def confusion_matrix(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Counts for each (actual, predicted) in {0,1} x {0,1}, zero-filled."""
    spark = pred.sparkSession
    grid = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    counts = (pred.groupBy(F.col(actual).cast("int").alias("actual"),
                           F.col(predicted).cast("int").alias("predicted"))
              .agg(F.count(F.lit(1)).alias("count")))
    return (grid.join(F.broadcast(counts), ["actual", "predicted"], "left")
            .select("actual", "predicted", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def classification_report(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """Precision, recall, F1 and support per class (0 and 1), with accuracy and
    macro / weighted averages; undefined ratios are 0."""
    a, p = F.col(actual).cast("int"), F.col(predicted).cast("int")
    c = pred.agg(*[F.count_if((a == i) & (p == j)).alias(f"n{i}{j}") for i in (0, 1) for j in (0, 1)])

    def safe(num, den):
        return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))

    total = F.col("n00") + F.col("n01") + F.col("n10") + F.col("n11")
    per_class = []
    for k in (0, 1):
        tp = F.col(f"n{k}{k}")
        pred_k = F.col(f"n0{k}") + F.col(f"n1{k}")
        act_k = F.col(f"n{k}0") + F.col(f"n{k}1")
        prec, rec = safe(tp, pred_k), safe(tp, act_k)
        f1 = F.when(prec + rec > 0, 2 * prec * rec / (prec + rec)).otherwise(F.lit(0.0))
        per_class.append((prec, rec, f1, act_k))
    acc = safe(F.col("n00") + F.col("n11"), total)
    rows = [F.struct(F.lit(str(k)).alias("label"), pr.alias("precision"), re.alias("recall"),
                     f1.alias("f1"), sup.cast("bigint").alias("support"))
            for k, (pr, re, f1, sup) in enumerate(per_class)]
    (p0, r0, f0, s0), (p1, r1, f1_, s1) = per_class
    rows.append(F.struct(F.lit("macro avg").alias("label"), ((p0 + p1) / 2).alias("precision"),
                         ((r0 + r1) / 2).alias("recall"), ((f0 + f1_) / 2).alias("f1"),
                         total.cast("bigint").alias("support")))

    def weighted(x0, x1):
        return F.when(total > 0, (x0 * s0 + x1 * s1) / total).otherwise(F.lit(0.0))

    rows.append(F.struct(F.lit("weighted avg").alias("label"), weighted(p0, p1).alias("precision"),
                         weighted(r0, r1).alias("recall"), weighted(f0, f1_).alias("f1"),
                         total.cast("bigint").alias("support")))
    rows.append(F.struct(F.lit("accuracy").alias("label"), acc.alias("precision"), acc.alias("recall"),
                         acc.alias("f1"), total.cast("bigint").alias("support")))
    return c.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def _score_table(pred: DataFrame, actual: str, score: str) -> DataFrame:
    """Positives and negatives per distinct score, with the totals of higher
    scores (distributed running sums over the distinct scores)."""
    per_score = (pred.groupBy(F.col(score).cast("double").alias("t"))
                 .agg(F.count_if(F.col(actual) == 1).alias("pos"),
                      F.count_if(F.col(actual) != 1).alias("neg")))
    return running_totals(per_score.withColumn("_desc", -F.col("t")), ["_desc"],
                          {"pos_above": F.col("pos"), "neg_above": F.col("neg"), "rank_above": F.lit(1)})


def roc_auc(pred: DataFrame, actual: str = "actual", score: str = "score") -> DataFrame:
    """Probability that a random positive outscores a random negative (ties
    count one half); null when a class is absent.  With the number of
    positives above each distinct score known, this is one aggregation:
    sum over scores of neg x (pos_above + pos / 2), over P x N."""
    tab = _score_table(pred, actual, score)
    agg = tab.agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
                  F.sum(F.col("neg").cast("double") * (F.col("pos_above") + F.col("pos") / 2.0)).alias("u"))
    return agg.select(
        F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
               F.col("u") / (F.col("positives").cast("double") * F.col("negatives").cast("double")))
        .alias("auc"),
        F.coalesce("positives", F.lit(0)).cast("bigint").alias("positives"),
        F.coalesce("negatives", F.lit(0)).cast("bigint").alias("negatives"))


def roc_curve(pred: DataFrame, actual: str = "actual", score: str = "score") -> DataFrame:
    """False and true positive rates at every distinct score (threshold: score
    >= t), descending, after a first row (null threshold, 0, 0)."""
    tab = _score_table(pred, actual, score)
    totals = tab.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    spark = pred.sparkSession
    first = spark.createDataFrame([(1, None, 0.0, 0.0)],
                                  "position int, threshold double, fpr double, tpr double")
    rates = (tab.crossJoin(F.broadcast(totals))
             .select((F.col("rank_above") + 2).cast("int").alias("position"), F.col("t").alias("threshold"),
                     F.when(F.col("N") > 0, (F.col("neg_above") + F.col("neg")) / F.col("N")).alias("fpr"),
                     F.when(F.col("P") > 0, (F.col("pos_above") + F.col("pos")) / F.col("P")).alias("tpr")))
    return first.unionByName(rates)


def regression_metrics(pred: DataFrame, actual: str = "actual", predicted: str = "predicted") -> DataFrame:
    """R squared (null when the actuals are constant), MAE, RMSE and row count."""
    y, p = F.col(actual).cast("double"), F.col(predicted).cast("double")
    stats = pred.agg(F.count(F.lit(1)).alias("m"), F.avg(y).alias("ybar"),
                     F.sum((y - p) * (y - p)).alias("sse"), F.sum(F.abs(y - p)).alias("sae"),
                     )
    centered = pred.crossJoin(F.broadcast(stats.select("ybar"))).agg(
        F.sum((y - F.col("ybar")) * (y - F.col("ybar"))).alias("sst"))
    joined = stats.crossJoin(centered)
    return joined.select(
        F.when(F.col("sst") > 0, 1 - F.col("sse") / F.col("sst")).alias("r2"),
        (F.col("sae") / F.col("m")).alias("mae"),
        F.sqrt(F.col("sse") / F.col("m")).alias("rmse"),
        F.col("m").cast("bigint").alias("test_rows"))
