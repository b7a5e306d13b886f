"""MLlib pipelines for the tabular models.

Penalties are stated as in the textbook objectives and translated into MLlib's
scaling: MLlib averages the loss over rows (and, for linear regression, scales the
label by its standard deviation), so the regularisation parameter is rescaled here.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_by_value

# The scoring function of ``depth_curve`` runs in Python workers; send it by value.
ship_by_value(__name__)

MISSING_LEVEL = "__missing__"


def one_hot_stages(text_cols: Sequence[str], prefix: str = "", null_level: bool = True) -> tuple[list, list[str]]:
    """Stages giving one 0/1 slot per training level of each text column.

    With ``null_level`` a null seen in training is a level of its own (it is relabelled
    first); otherwise a null sets every slot to 0.  A value not seen in training sets
    every slot of its column to 0 (``handleInvalid='keep'`` puts it in an extra slot
    that ``dropLast`` removes).
    """
    if not text_cols:
        return [], []
    if null_level:
        fill = ", ".join(f"coalesce(`{c}`, '{MISSING_LEVEL}') AS `{prefix}{c}__lvl`" for c in text_cols)
    else:
        fill = ", ".join(f"`{c}` AS `{prefix}{c}__lvl`" for c in text_cols)
    relabel = SQLTransformer(statement=f"SELECT *, {fill} FROM __THIS__")
    idx = StringIndexer(inputCols=[f"{prefix}{c}__lvl" for c in text_cols],
                        outputCols=[f"{prefix}{c}__idx" for c in text_cols],
                        handleInvalid="keep", stringOrderType="alphabetAsc")
    ohe = OneHotEncoder(inputCols=[f"{prefix}{c}__idx" for c in text_cols],
                        outputCols=[f"{prefix}{c}__ohe" for c in text_cols], dropLast=True)
    return [relabel, idx, ohe], [f"{prefix}{c}__ohe" for c in text_cols]


def fit_logistic(train: DataFrame, text_cols: Sequence[str], numeric_cols: Sequence[str], label: str,
                 c_value: float = 1.0, max_iter: int = 1000) -> PipelineModel:
    """One-hot encoded L2 logistic regression minimising ||w||^2 / 2 + C * sum(log-loss).

    MLlib minimises mean(log-loss) + regParam * ||w||^2 / 2, so regParam = 1 / (C n).
    The intercept is not penalised and features are not standardised.
    """
    n = train.count()
    stages, ohe_cols = one_hot_stages(text_cols)
    assembler = VectorAssembler(inputCols=list(numeric_cols) + ohe_cols, outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=1.0 / (c_value * max(n, 1)),
                            elasticNetParam=0.0, standardization=False, fitIntercept=True,
                            maxIter=max_iter, tol=1e-9, threshold=0.5)
    return Pipeline(stages=stages + [assembler, lr]).fit(train)


def fit_ridge(train: DataFrame, text_cols: Sequence[str], numeric_cols: Sequence[str], label: str,
              alpha: float = 1.0) -> PipelineModel:
    """Ridge regression minimising sum((y - c - x b)^2) + alpha ||b||^2, intercept free.

    Numeric nulls take the training mean; text columns are one-hot encoded.  A column
    without any training value counts as 0.  MLlib's
    normal-equation solver minimises SSE / (2n) + regParam ||b||^2 / 2 on a label scaled
    by its population standard deviation, so regParam = alpha * sd(y) / n gives the same
    coefficients.
    """
    known = [F.count(F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))).alias(c) for c in numeric_cols]
    known += [F.count(c).alias(c) for c in text_cols]
    stats = train.agg(F.count(F.col(label)).alias("n"), F.stddev_pop(F.col(label)).alias("sd"), *known).first()
    n, sd = int(stats["n"]), float(stats["sd"] or 0.0)
    reg = alpha * sd / n if n > 0 and sd > 0 else 0.0
    imputed = [f"{c}__imp" for c in numeric_cols]
    filled = [c for c in numeric_cols if stats[c]]
    zeros = ", ".join(["*", *[f"double(0) AS `{c}__imp`" for c in numeric_cols if not stats[c]]])
    fills: list = [SQLTransformer(statement=f"SELECT {zeros} FROM __THIS__")]
    if filled:
        fills.append(Imputer(inputCols=filled, outputCols=[f"{c}__imp" for c in filled], strategy="mean"))
    stages, ohe_cols = one_hot_stages([c for c in text_cols if stats[c]], null_level=False)
    assembler = VectorAssembler(inputCols=imputed + ohe_cols, outputCol="features")
    lin = LinearRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=0.0,
                           standardization=False, fitIntercept=True, solver="normal")
    return Pipeline(stages=fills + stages + [assembler, lin]).fit(train)


def fit_tree(train: DataFrame, feature_cols: Sequence[str], label: str, max_depth: int, seed: int = 42,
             max_bins: int = 256) -> PipelineModel:
    """Gini classification tree on numeric features (text already coded as integers)."""
    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features", handleInvalid="keep")
    tree = DecisionTreeClassifier(featuresCol="features", labelCol=label, impurity="gini", maxDepth=max_depth,
                                  maxBins=max_bins, seed=seed, minInstancesPerNode=1, minInfoGain=0.0,
                                  cacheNodeIds=True, checkpointInterval=10)
    return Pipeline(stages=[assembler, tree]).fit(train)


def accuracy(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """Share of rows whose prediction equals the label (one row, column ``accuracy``)."""
    return scored.agg(F.avg((F.col(label).cast("double") == F.col(prediction).cast("double")).cast("double"))
                      .alias("accuracy"))


def split_accuracy(model, train: DataFrame, val: DataFrame, label: str) -> tuple[float, float]:
    """Training and validation accuracy from one scoring pass over both parts."""
    both = train.withColumn("_part", F.lit(0)).unionByName(val.withColumn("_part", F.lit(1)))
    scored = model.transform(both)
    hit = (F.col(label).cast("double") == F.col("prediction").cast("double")).cast("double")
    got = {r["_part"]: r["acc"] for r in scored.groupBy("_part").agg(F.avg(hit).alias("acc")).collect()}
    return got.get(0), got.get(1)


def ohe_feature_names(model: PipelineModel, numeric_cols: Sequence[str], text_cols: Sequence[str]) -> list[str]:
    """Names of the assembled features: numeric names, then ``<col>_<level>`` per one-hot slot."""
    names = list(numeric_cols)
    indexers = [s for s in model.stages if hasattr(s, "labelsArray")]
    if indexers:
        levels = dict(zip(indexers[0].getInputCols(), indexers[0].labelsArray))
        for c in text_cols:
            names += [f"{c}_{level}" for level in levels.get(f"{c}__lvl", [])]
    return names


def tree_arrays(model: PipelineModel) -> dict[str, list]:
    """The fitted tree as parallel node arrays (children -1 for a leaf), root at index 0.

    The node count is at most 2^(maxDepth + 1) - 1, a bound set by the parameters, so
    the arrays can travel with the scoring tasks.
    """
    nodes: dict[str, list] = {"feature": [], "threshold": [], "left": [], "right": [], "prediction": []}
    stack = [(model.stages[-1]._java_obj.rootNode(), -1, "")]
    while stack:
        node, parent, side = stack.pop()
        idx = len(nodes["prediction"])
        if parent >= 0:
            nodes[side][parent] = idx
        nodes["prediction"].append(float(node.prediction()))
        nodes["left"].append(-1)
        nodes["right"].append(-1)
        if node.getClass().getSimpleName() == "InternalNode":
            split = node.split()
            nodes["feature"].append(int(split.featureIndex()))
            nodes["threshold"].append(float(split.threshold()))
            stack.append((node.rightChild(), idx, "right"))
            stack.append((node.leftChild(), idx, "left"))
        else:
            nodes["feature"].append(-1)
            nodes["threshold"].append(0.0)
    return nodes


def depth_curve(model: PipelineModel, train: DataFrame, val: DataFrame, feature_cols: Sequence[str], label: str,
                max_depth: int) -> list[tuple[int, float, float]]:
    """Training and validation accuracy of the tree cut at every depth 1..max_depth.

    A greedy tree grown to depth d makes the same splits as a deeper tree down to depth
    d, and a node's prediction is its majority class, so cutting one deep tree gives
    every shallower tree.  Rows are scored once: each walks the tree and reports the
    prediction reached at every depth; Spark then averages the hits per depth and part.
    """
    nodes = tree_arrays(model)
    cols = list(feature_cols)

    def score(batches):
        import numpy as np
        import pandas as pd

        feat = np.asarray(nodes["feature"])
        thr = np.asarray(nodes["threshold"])
        left = np.asarray(nodes["left"])
        right = np.asarray(nodes["right"])
        pred = np.asarray(nodes["prediction"])
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            y = pdf[label].to_numpy(dtype=float)
            node = np.zeros(len(pdf), dtype=int)
            hits = np.zeros((len(pdf), max_depth))
            for d in range(max_depth):
                inner = left[node] >= 0
                go_left = x[np.arange(len(pdf)), np.where(inner, feat[node], 0)] <= thr[node]
                node = np.where(inner, np.where(go_left, left[node], right[node]), node)
                hits[:, d] = pred[node] == y
            yield pd.DataFrame({"_part": pdf["_part"].to_numpy(), "_hits": list(hits)})

    both = train.select(*cols, label, F.lit(0).alias("_part")).unionByName(
        val.select(*cols, label, F.lit(1).alias("_part")))
    scored = both.mapInPandas(score, "_part int, _hits array<double>")
    per_depth = scored.select("_part", F.posexplode("_hits").alias("_d", "_hit")).groupBy("_part", "_d").agg(
        F.avg("_hit").alias("acc"))
    got = {(r["_part"], r["_d"]): r["acc"] for r in per_depth.collect()}
    return [(d + 1, got.get((0, d)), got.get((1, d))) for d in range(max_depth)]
