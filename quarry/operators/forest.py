"""Random-forest classification of patches with Spark ML.

Training uses ``pyspark.ml.classification.RandomForestClassifier``: Spark
bins the features, grows every tree level by level across executors and
keeps only the trees on the driver. Scoring supports two rules: Spark's own
soft vote (mean of the trees' leaf class shares) and a hard vote (one vote
per tree, ties to class 0). The hard vote reads each tree's leaf from
``leafCol`` and looks the leaf's class up in a small table built from the
model itself, so scoring stays a JVM transform and a join.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FOREST_PARAMS = dict(numTrees=128, maxDepth=16, maxBins=128, impurity="gini",
                     featureSubsetStrategy="sqrt", seed=42)

#: Tells Spark ML the label's classes, which it would otherwise look for in all rows.
TWO_CLASSES = {"ml_attr": {"type": "nominal", "num_vals": 2}}

#: Parts that the training rows are dealt into by default.
PARTITIONS = 16


def as_vectors(samples: DataFrame) -> DataFrame:
    """Add the ML ``vec`` column from the ``features`` array."""
    return samples.withColumn("vec", array_to_vector("features"))


def train_forest(samples: DataFrame, partitions: int = PARTITIONS, features: Column | None = None,
                 **params) -> RandomForestClassificationModel:
    """Two-class forest on ``(features array<double>, label double)`` rows.

    ``partitions`` is part of the model's definition, like its seed. It bounds the
    number of tasks, so choose it by the size of the data and the cluster.
    ``features`` is what the trees see of a row, by default its ``features`` as they are.
    It is worked out where the rows have been dealt to, so that only the rows are shuffled.
    """
    if samples.isEmpty():
        raise ValueError("there are no labelled patches of the right shape to train on")
    settings = {**FOREST_PARAMS, **params}
    clf = RandomForestClassifier(featuresCol="vec", labelCol="label", **settings)
    # Trees sample their rows by partition, so rows are dealt out and ordered by
    # a hash: the same samples give the same forest on any number of cores.
    seen = F.col("features") if features is None else features
    rows = (samples.select("features", "label", F.xxhash64(seen, "label").alias("place"))
            .repartition(partitions, "place").sortWithinPartitions("place")
            .select(seen.alias("features"), F.col("label").alias("label", metadata=TWO_CLASSES)))
    return clf.fit(as_vectors(rows))


def save_model(model: RandomForestClassificationModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_model(path: str) -> RandomForestClassificationModel:
    return RandomForestClassificationModel.load(path)


def describe_forest(spark: SparkSession, model_path: str) -> DataFrame:
    """One row per node of a saved forest.

    ``(tree, node, is_leaf, feature, threshold, prediction, left, right,
    impurity, gain, count)``; ``feature``/``threshold`` are null for leaves.
    """
    nodes = spark.read.parquet(f"{model_path}/data")
    d = F.col("nodeData")
    leaf = d["leftChild"] < 0
    return nodes.select(
        F.col("treeID").alias("tree"), d["id"].alias("node"), leaf.alias("is_leaf"),
        F.when(~leaf, d["split"]["featureIndex"]).alias("feature"),
        F.when(~leaf, F.get(d["split"]["leftCategoriesOrThreshold"], 0)).alias("threshold"),
        d["prediction"].alias("prediction"),
        F.when(~leaf, d["leftChild"]).alias("left"), F.when(~leaf, d["rightChild"]).alias("right"),
        d["impurity"].alias("impurity"), d["gain"].alias("gain"), d["rawCount"].alias("count"))


def leaf_votes(spark: SparkSession, model_path: str) -> DataFrame:
    """``(tree, leaf, vote)``: each leaf's class, leaves numbered in node order.

    ``leafCol`` reports a leaf by its rank among the tree's leaves in node-id
    (pre-order) order, which is how the saved model numbers nodes.
    """
    nodes = describe_forest(spark, model_path).where("is_leaf")
    return nodes.select(
        "tree",
        (F.row_number().over(_by_tree()) - 1).alias("leaf"),
        F.col("prediction").alias("vote"))


def _by_tree():
    from pyspark.sql.window import Window
    return Window.partitionBy("tree").orderBy("node")


def predict(model: RandomForestClassificationModel, samples: DataFrame,
            voting: str = "hard", votes: DataFrame | None = None,
            keep: tuple[str, ...] = ("patch_id", "label")) -> DataFrame:
    """``(keep..., prediction, probability)`` for every row of ``samples``.

    ``voting='soft'``: probability is the mean of the trees' class-1 shares.
    ``voting='hard'``: probability is the share of trees voting 1, and
    ``votes`` (from ``leaf_votes``) must be given; ties go to class 0.
    """
    scored = model.setFeaturesCol("vec")
    if voting == "soft":
        out = scored.setLeafCol("").transform(as_vectors(samples))
        return out.select(*keep, F.get(vector_to_array("probability"), 1).alias("probability"),
                          F.when(F.get(vector_to_array("probability"), 1) > 0.5, 1.0)
                          .otherwise(0.0).alias("prediction"))
    if votes is None:
        raise ValueError("hard voting needs the leaf table from leaf_votes")
    n_trees = model.getNumTrees
    leaves = (scored.setLeafCol("leaves").transform(as_vectors(samples))
              .select(*keep, "leaves", F.monotonically_increasing_id().alias("_row"))
              .select(*keep, "_row", F.posexplode(vector_to_array("leaves")).alias("tree", "leaf"))
              .withColumn("leaf", F.col("leaf").cast("int")))
    tally = (leaves.join(votes, ["tree", "leaf"])
             .groupBy("_row", *keep).agg(F.sum("vote").alias("_ones")))
    share = F.col("_ones") / F.lit(float(n_trees))
    return tally.select(*keep, share.alias("probability"),
                        F.when(share > 0.5, 1.0).otherwise(0.0).alias("prediction"))
