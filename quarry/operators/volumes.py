"""Labelled 3-D image patches: validity, voxels and symmetry images.

A patch is a flat ``array<double>`` of ``n*n*d`` intensities (default
21 x 21 x 7 = 3,087) indexed ``n*d*x + d*y + z``. Every transform below is a
JVM array expression over that column; a patch never leaves its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions import voxels as V

DIMS = V.DEFAULT_DIMS


def size_of(dims=DIMS) -> int:
    n, m, d = dims
    return n * m * d


def shape_problem(features: Column, dims=DIMS) -> Column:
    """``wrong_length``, ``nan`` (a NaN or null value) or null for a good patch."""
    bad_value = F.exists(features, lambda v: v.isNull() | F.isnan(v))
    return (F.when(features.isNull() | (F.size(features) != size_of(dims)), F.lit("wrong_length"))
            .when(bad_value, F.lit("nan")))


def well_shaped(features: Column, dims=DIMS) -> Column:
    return shape_problem(features, dims).isNull()


def valid_patches(patches: DataFrame, dims=DIMS) -> DataFrame:
    """One row per patch_id of the right shape with no NaN; label may be null."""
    return (patches.where(well_shaped(F.col("features"), dims))
            .dropDuplicates(["patch_id"])
            .select("patch_id", "scan_id", "features", "label"))


def patch_quarantine(patches: DataFrame, dims=DIMS) -> DataFrame:
    """Rows excluded by ``valid_patches``, with ``reason``."""
    return (patches.withColumn("reason", shape_problem(F.col("features"), dims))
            .where(F.col("reason").isNotNull()))


def right_length(patches: DataFrame, dims=DIMS) -> DataFrame:
    """One row per patch_id with exactly the right number of values (NaN kept)."""
    return (patches.where(F.size("features") == size_of(dims))
            .dropDuplicates(["patch_id"]))


def usable(patches: DataFrame, dims=DIMS) -> DataFrame:
    """Rows fit for training or scoring with a label: right shape, label 0 or 1."""
    return patches.where(well_shaped(F.col("features"), dims) & F.col("label").isin(0.0, 1.0))


def explode_voxels(patches: DataFrame, dims=DIMS) -> DataFrame:
    """``(patch_id, x, y, z, value)`` per cell."""
    cells = patches.select("patch_id", F.posexplode("features").alias("i", "value"))
    x, y, z = V.coords(F.col("i"), dims)
    return cells.select("patch_id", x.alias("x"), y.alias("y"), z.alias("z"), "value")


def mirror(features: Column, dims=DIMS, zero_center: bool = False) -> Column:
    """M: ``out[x, y, z] = in[n-1-x, y, z]``.

    ``zero_center=True`` leaves the centre plane at 0.0, as the original
    helper did.
    """
    n = dims[0]
    plane = (n - 1) // 2 if zero_center and n % 2 == 1 else None
    return V.image(features, dims, V.mirror_source, zero_plane=plane)


def rotate(features: Column, dims=DIMS, turns: int = 1) -> Column:
    """R applied ``turns`` times; R is ``out[x, y, z] = in[y, n-1-x, z]``."""
    return V.image(features, dims, V.turns_source(turns))


def expand_symmetries(features: Column, dims=DIMS) -> Column:
    """v, Mv, Rv, MRv, R2v, MR2v, R3v, MR3v concatenated (MRv = M applied to Rv)."""
    images = []
    for t in range(4):
        rot = V.turns_source(t)
        images.append(V.image(features, dims, rot))
        images.append(V.image(features, dims, V.compose(rot, V.mirror_source)))
    return F.concat(*images)


def with_features(patches: DataFrame, features: Column) -> DataFrame:
    return patches.select("patch_id", features.alias("features"), "label")


def threshold_predictions(patches: DataFrame, index: int, threshold: float) -> DataFrame:
    """Stand-in classifier: 1.0 when ``features[index] > threshold``."""
    return patches.withColumn(
        "prediction", F.when(F.get("features", index) > threshold, 1.0).otherwise(0.0))


def evaluate(predictions: DataFrame) -> DataFrame:
    """One row ``(n, errors, tp, tn, fp, fn)`` from ``label`` and ``prediction``."""
    label, pred = F.col("label"), F.col("prediction")
    return predictions.agg(
        F.count("*").alias("n"),
        F.count_if(label != pred).alias("errors"),
        F.count_if((label == 1.0) & (pred == 1.0)).alias("tp"),
        F.count_if((label == 0.0) & (pred == 0.0)).alias("tn"),
        F.count_if((label == 0.0) & (pred == 1.0)).alias("fp"),
        F.count_if((label == 1.0) & (pred == 0.0)).alias("fn"))
