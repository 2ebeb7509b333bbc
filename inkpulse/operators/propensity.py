"""Click propensity: design matrix, logistic and boosted-tree models, scoring.

Design matrix per (reader, article, hour): cosine of profile and article
vector (0 if cold or unknown), ln(1 + history length), topic entropy, raw
hour, train popularity (0 if unseen) and a one-hot over the catalogue's
desks in ascending order (no level dropped; all zero off-catalogue).

The logistic model standardises each column by its population mean and
deviation (1 if zero) and minimises 0.5|b|^2 + C * sum w * logloss with
balanced class weights w = n / (2 n_class), by Newton steps whose gradient
and Hessian are Spark aggregates (one pass per step, a handful of steps).
The fitted model is a small coefficient table; a score is a sigmoid
expression over it, so scoring stays in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from inkpulse.functions.columns import zeros
from inkpulse.functions.lookup import beside, read_beside
from inkpulse.functions.matrices import sum_matrices
from inkpulse.operators.profiles import DIM

BASE_FEATURES = ["cosine", "log_history", "entropy", "hour", "popularity"]


def desk_levels(articles: DataFrame) -> list[str]:
    """Sorted distinct desks of the catalogue (a short editorial list)."""
    return [r[0] for r in articles.select("category").distinct().orderBy("category").collect()]


def reader_features(resolved, history_length, entropy) -> DataFrame:
    """(user_id, uvec, cold, log_history, entropy) for every resolved reader."""
    return (
        resolved.select("user_id", F.col("vec").alias("uvec"), "cold")
        .join(history_length, "user_id", "left")
        .join(entropy, "user_id", "left")
        .select(
            "user_id",
            "uvec",
            "cold",
            F.log1p(F.coalesce("n_history", F.lit(0)).cast("double")).alias("log_history"),
            F.coalesce("entropy", F.lit(0.0)).alias("entropy"),
        )
    )


def article_features(articles, vectors, popularity) -> DataFrame:
    """(news_id, avec, popularity, category) for every article id known anywhere."""
    ids = (
        articles.select("news_id")
        .unionByName(vectors.select("news_id"))
        .unionByName(popularity.select("news_id"))
        .distinct()
    )
    return (
        ids.join(vectors.select("news_id", F.col("vec").alias("avec")), "news_id", "left")
        .join(popularity.select("news_id", "popularity"), "news_id", "left")
        .join(articles.select("news_id", "category"), "news_id", "left")
        .select(
            "news_id",
            "avec",
            F.coalesce("popularity", F.lit(0.0)).alias("popularity"),
            "category",
        )
    )


def click_features(
    pairs: DataFrame, readers: DataFrame, arts: DataFrame, desks: list[str], dim: int = DIM
) -> DataFrame:
    """Add the design columns to rows holding (user_id, news_id, hour).

    There are far more pairs than readers or articles, so they are dealt out by reader
    without vectors, and each block of them is sent every article once.
    """
    taste = F.when(F.coalesce("cold", F.lit(True)) | F.col("uvec").isNull(), zeros(dim)).otherwise(F.col("uvec"))
    known_readers = readers.select(
        F.col("user_id").alias("key"), F.concat(taste, F.array("log_history", "entropy")).alias("vec"), F.lit(None).cast("string").alias("name")
    )
    known_arts = arts.select(
        F.col("news_id").alias("key"), F.concat(F.coalesce("avec", zeros(dim)), F.array("popularity")).alias("vec"), F.col("category").alias("name")
    )
    columns = pairs.columns
    made = ["cosine", "log_history", "entropy", "popularity"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        (articles, profiles), rows = read_beside(batches, dim + 1, dim + 2)
        for batch in rows:
            article, desk = articles.find(batch["news_id"])
            reader, _ = profiles.find(batch["user_id"])
            cosine = np.zeros(batch.num_rows)
            for i in range(dim):
                cosine += reader[:, i] * article[:, i]
            values = [cosine, reader[:, dim], reader[:, dim + 1], article[:, dim]]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), *map(pa.array, values), desk], names=[*columns, *made, "category"]
            )

    schema = T.StructType([
        *(T.StructField(f.name, f.dataType) for f in pairs.schema),
        *(T.StructField(c, T.DoubleType()) for c in made),
        T.StructField("category", T.StringType()),
    ])
    joined = beside(pairs, "user_id", known_arts, known_readers).mapInArrow(run, schema)
    onehot = F.array(
        *[
            F.when(F.col("category") == F.lit(d), F.lit(1.0)).otherwise(F.lit(0.0))
            for d in desks
        ]
    ) if desks else F.array().cast("array<double>")
    return joined.select(
        *(c for c in columns if c != "hour"), "cosine", "log_history", "entropy", F.col("hour").cast("double").alias("hour"), "popularity", onehot.alias("desk_onehot")
    )


def feature_columns(desks: list[str]) -> list[tuple[str, Column]]:
    cols = [(f, F.col(f)) for f in BASE_FEATURES]
    cols += [(f"desk={d}", F.col("desk_onehot")[i]) for i, d in enumerate(desks)]
    return cols


@dataclass
class ClickModel:
    """Standardised logistic click model as a coefficient table."""

    coefficients: DataFrame  # feature, mean, scale, coefficient
    desks: list[str]

    def logit(self) -> Column:
        rows = {r["feature"]: r for r in self.coefficients.collect()}
        z = F.lit(rows["intercept"]["coefficient"])
        for name, col in feature_columns(self.desks):
            r = rows[name]
            z = z + F.lit(r["coefficient"]) * (col - F.lit(r["mean"])) / F.lit(r["scale"])
        return z

    def propensity(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.logit()))


class SingleClassError(ValueError):
    """The training rows hold only one class."""


def fit_click_logistic(
    rows: DataFrame, desks: list[str], c: float = 1.0, max_iter: int = 100
) -> ClickModel:
    """Class-balanced L2 logistic regression on standardised design columns."""
    from inkpulse.session import materialize

    spark = rows.sparkSession
    feats = feature_columns(desks)
    # Every Newton step reads all rows, so they are spread over all cores and written once.
    wanted = rows.select(F.col("clicked"), *[col.alias(f"x{i}") for i, (_, col) in enumerate(feats)])
    tasks = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    design = materialize(wanted.repartition(tasks), "click_design")
    stats = design.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("clicked").alias("pos"),
        *[F.avg(f"x{i}").alias(f"m{i}") for i in range(len(feats))],
        *[F.stddev_pop(f"x{i}").alias(f"s{i}") for i in range(len(feats))],
    ).first()
    n, pos = int(stats["n"]), int(stats["pos"] or 0)
    if pos == 0 or pos == n:
        raise SingleClassError("click model needs both clicked and unclicked events")
    means = [float(stats[f"m{i}"]) for i in range(len(feats))]
    scales = [float(stats[f"s{i}"]) if stats[f"s{i}"] else 1.0 for i in range(len(feats))]
    theta = newton_logistic(design, means, scales, (n / (2.0 * (n - pos)), n / (2.0 * pos)), c, max_iter)
    table = [(name, means[i], scales[i], float(theta[i])) for i, (name, _) in enumerate(feats)]
    table.append(("intercept", 0.0, 1.0, float(theta[-1])))
    df = spark.createDataFrame(table, "feature string, mean double, scale double, coefficient double")
    return ClickModel(df, desks)


def newton_logistic(
    design: DataFrame,
    means: list[float],
    scales: list[float],
    weights: tuple[float, float],
    c: float = 1.0,
    max_iter: int = 100,
    tol: float = 1e-10,
) -> np.ndarray:
    """Minimise 0.5|b|^2 + c * sum w * logloss (intercept unpenalised) by Newton steps.

    `design` holds `clicked` and x0, x1, ..., which each step scales by `means` and
    `scales` as it reads them; `weights` are those of unclicked and clicked rows. It
    is read once per step, so it should be a stored table. A step brings one matrix
    of objective, gradient and Hessian to the driver, which solves for the next. The
    objective is strictly convex, so the optimum is unique; a step that raises it is
    halved.
    """
    p = len(means)
    q = p + 1
    penal = np.r_[np.ones(p), 0.0]
    centre, spread = np.array(means), np.array(scales)

    def stats(th):
        def part(pdf):
            """Hessian and gradient side by side, and the objective in the corner below."""
            x = (pdf[[f"x{i}" for i in range(p)]].to_numpy(dtype=float) - centre) / spread
            x = np.column_stack([x, np.ones(len(x))])
            y = pdf["clicked"].to_numpy(dtype=float)
            w, z = np.where(y == 1, weights[1], weights[0]), x @ th
            prob = 1.0 / (1.0 + np.exp(-z))
            out = np.zeros((q + 1, q + 1))
            out[:q, :q] = (x * (w * prob * (1.0 - prob))[:, None]).T @ x
            out[:q, q] = x.T @ (w * (prob - y))
            out[q, q] = w @ (np.log1p(np.exp(-np.abs(z))) + np.maximum(z, 0.0) - y * z)
            return out

        total = c * sum_matrices(design, part, q + 1, q + 1)
        f = 0.5 * float(np.sum(penal * th * th)) + total[q, q]
        return f, penal * th + total[:q, q], total[:q, :q] + np.diag(penal)

    theta = np.zeros(q)
    f, g, hm = stats(theta)
    for _ in range(max_iter):
        step = np.linalg.solve(hm, g)
        scale = 1.0
        while True:
            cand = theta - scale * step
            f2, g2, h2 = stats(cand)
            if f2 <= f + 1e-12 * abs(f) or scale < 1e-6:
                break
            scale /= 2.0
        theta, f, g, hm = cand, f2, g2, h2
        if np.max(np.abs(scale * step)) < tol:
            break
    return theta


def fit_click_gbdt(rows: DataFrame, desks: list[str], rounds: int = 200, seed: int = 42):
    """Boosted trees on the raw design columns (no scaling, no class weights)."""
    from inkpulse.session import checkpoint_dir

    checkpoint_dir(rows.sparkSession)  # long boosting runs cut their lineage there
    classes = rows.agg(F.min("clicked"), F.max("clicked")).first()
    if classes[0] == classes[1]:
        raise SingleClassError("click model needs both clicked and unclicked events")
    gbt = GBTClassifier(maxIter=rounds, stepSize=0.1, seed=seed, maxDepth=3)
    model = gbt.fit(_assembled(rows, desks).select("features", F.col("clicked").cast("double").alias("label")))
    return model, [name for name, _ in feature_columns(desks)]


def _assembled(rows: DataFrame, desks: list[str]) -> DataFrame:
    """Rows with their design columns as one vector, `features`."""
    names = [f"x{i}" for i in range(len(feature_columns(desks)))]
    wide = rows.select("*", *[col.alias(n) for n, (_, col) in zip(names, feature_columns(desks))])
    return VectorAssembler(inputCols=names, outputCol="features").transform(wide).drop(*names)


def save_gbdt(model: GBTClassificationModel, path: str) -> None:
    model.write().overwrite().save(path)


def score_gbdt(rows: DataFrame, desks: list[str], path: str) -> DataFrame:
    """Adds the click probability (`propensity`) that a saved boosted-tree model gives each row."""
    scored = GBTClassificationModel.load(path).transform(_assembled(rows, desks))
    return scored.withColumn("propensity", vector_to_array("probability")[1]).select(*rows.columns, "propensity")


def score(rows: DataFrame, model: ClickModel) -> DataFrame:
    return rows.withColumn("propensity", model.propensity())
