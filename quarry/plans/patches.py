"""Patch classification jobs: split, symmetry images, forest, evaluation.

Query functions take ``(spark, folder)`` and read the ``patches`` table
(``patch_id, scan_id, features, label``). Command line::

    python -m quarry.plans.patches split <patches folder> <output folder> [seed]
    python -m quarry.plans.patches classify <data folder> <output folder> [y]

``split`` writes ``train``, ``validate`` and ``test`` CSV folders; ``classify``
trains on ``<data>/train``, scores ``<data>/validate``, prints the metrics and
the trees, and saves the model to ``<output>/model``; a third argument ``y``
expands every patch to its eight symmetry images first.
"""

from __future__ import annotations

import sys
from multiprocessing.pool import ThreadPool

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from quarry.operators import forest as FO
from quarry.operators import volumes as VO
from quarry.operators.graph import dense_ids
from quarry.session import build_session, fresh_dir
from quarry.sources.readers import labeled_vector_lines, read_labeled_vectors, read_table

TABLE = "patches"
SHARES = (("train", 0.70), ("validate", 0.15), ("test", 0.15))
SEED = 42
# Centre voxel (x 10, y 10, z 3) of a 21 x 21 x 7 patch and the stand-in rule.
CENTRE_INDEX = 1543
CENTRE_THRESHOLD = 100.0

# DuckDB statements over ``patches`` that state what the queries return.
SPLIT_SQL = """
SELECT patch_id,
       CASE WHEN u < 0.70 THEN 'train' WHEN u < 0.85 THEN 'validate' ELSE 'test' END AS split
FROM (SELECT patch_id,
             CAST(('0x' || substr(md5('42:' || CAST(patch_id AS VARCHAR)), 1, 8)) AS BIGINT)
               / 4294967296.0 AS u
      FROM (SELECT DISTINCT patch_id FROM patches))
"""

_ONE_PER_ID = """
WITH p AS (SELECT DISTINCT ON (patch_id) patch_id, scan_id, features, label
           FROM patches WHERE len(features) = 3087)
"""

VALID_PATCHES_SQL = _ONE_PER_ID + """
SELECT patch_id, scan_id, features, label FROM p
WHERE NOT list_bool_or(list_transform(features, lambda v: v IS NULL OR isnan(v)))
"""

EXPLODE_VOXELS_SQL = _ONE_PER_ID + """
SELECT patch_id, CAST(i // 147 AS INTEGER) AS x, CAST((i % 147) // 7 AS INTEGER) AS y,
       CAST(i % 7 AS INTEGER) AS z, value
FROM (SELECT patch_id, generate_subscripts(features, 1) - 1 AS i, unnest(features) AS value
      FROM p)
"""


def _image_sql(source: str) -> str:
    """features read through ``source``, a flat 0-based index in x, y, z."""
    cell = source.replace("x", "(i // 147)").replace("y", "((i % 147) // 7)").replace("z", "(i % 7)")
    return f"list_transform(range(3087), lambda i: features[{cell} + 1])"


_M = _image_sql("(20 - x) * 147 + y * 7 + z")
_R = _image_sql("y * 147 + (20 - x) * 7 + z")

MIRROR_PATCHES_SQL = _ONE_PER_ID + f"SELECT patch_id, {_M} AS features, label FROM p"

MIRROR_ZERO_CENTER_SQL = _ONE_PER_ID + """
SELECT patch_id, list_transform(range(3087), lambda i:
         CASE WHEN i // 147 = 10 THEN 0.0 ELSE features[(20 - i // 147) * 147 + i % 147 + 1] END)
       AS features, label FROM p
"""

ROTATE_PATCHES_SQL = _ONE_PER_ID + f"SELECT patch_id, {_R} AS features, label FROM p"

EXPAND_SYMMETRIES_SQL = _ONE_PER_ID + "SELECT patch_id, flatten([" + ", ".join(
    _image_sql(src) for src in [
        "x * 147 + y * 7 + z", "(20 - x) * 147 + y * 7 + z",
        "y * 147 + (20 - x) * 7 + z", "y * 147 + x * 7 + z",
        "(20 - x) * 147 + (20 - y) * 7 + z", "x * 147 + (20 - y) * 7 + z",
        "(20 - y) * 147 + x * 7 + z", "(20 - y) * 147 + (20 - x) * 7 + z"]) + \
    "]) AS features, label FROM p"

EVALUATE_THRESHOLD_SQL = """
WITH s AS (SELECT label, CASE WHEN features[1544] > 100 THEN 1.0 ELSE 0.0 END AS prediction
           FROM patches
           WHERE len(features) = 3087 AND label IN (0.0, 1.0)
             AND NOT list_bool_or(list_transform(features, lambda v: v IS NULL OR isnan(v))))
SELECT count(*) AS n, count(*) FILTER (WHERE label <> prediction) AS errors,
       count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
       count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
       count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
       count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn
FROM s
"""


def _patches(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TABLE)


# ------------------------------------------------------------------ split

def split_key(key: Column, seed: int = SEED) -> Column:
    """Uniform number in [0, 1) from the first 32 bits of md5('seed:key')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") / F.lit(2.0 ** 32)


def assign_split(df: DataFrame, key: str = "patch_id", seed: int = SEED,
                 shares=SHARES) -> DataFrame:
    """Add ``split``: each key goes to a set independently with the given shares.

    Depends only on the key and the seed, so every row of one key goes to the
    same set whatever the partitioning or order.
    """
    u = split_key(F.col(key), seed)
    bound, expr = 0.0, None
    for name, share in shares:
        bound += share
        cond = u < F.lit(bound)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return df.withColumn("split", expr.otherwise(F.lit(shares[-1][0])))


def split_patches(spark: SparkSession, folder: str) -> DataFrame:
    """``(patch_id, split)`` for every distinct patch id."""
    return assign_split(_patches(spark, folder).select("patch_id").distinct())


def write_patch_sets(patches: DataFrame, path: str) -> None:
    """Write one row per sound patch to ``<path>/sets/split=<name>``, the others to ``<path>/quarantine``.

    Earlier output there is replaced.
    """
    assign_split(VO.valid_patches(patches)).write.mode("overwrite").partitionBy("split").parquet(f"{path}/sets")
    VO.patch_quarantine(patches).dropDuplicates(["patch_id"]).write.mode("overwrite").parquet(f"{path}/quarantine")


def prepare_patch_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Patches written to their sets or set aside: where each went, and why if set aside."""
    path = fresh_dir(spark, "patch-sets")
    write_patch_sets(_patches(spark, folder), path)
    reason = F.when(F.col("reason") == "nan", "NaN").otherwise("wrong length")
    return (spark.read.schema("patch_id long, split string").parquet(f"{path}/sets")
            .select("patch_id", F.col("split").alias("destination"), F.lit(None).cast("string").alias("reason"))
            .union(spark.read.parquet(f"{path}/quarantine").select("patch_id", F.lit("quarantine"), reason)))


def run_split(spark: SparkSession, input_path: str, output_path: str, seed: int = SEED) -> None:
    """Labelled CSV lines in; ``train``, ``validate``, ``test`` CSV folders out.

    Lines are keyed by their own text, so reruns give the same sets.
    """
    lines = spark.read.text(input_path)
    keyed = assign_split(lines, "value", seed)
    for name, _ in SHARES:
        keyed.where(F.col("split") == name).select("value") \
            .write.mode("overwrite").text(f"{output_path}/{name}")


# ------------------------------------------------------- shapes and images

def valid_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Patches of the right shape with no NaN, one row per id."""
    return VO.valid_patches(_patches(spark, folder))


def patch_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Rows set aside by valid_patches, with the reason."""
    return VO.patch_quarantine(_patches(spark, folder))


def _one_per_id(spark: SparkSession, folder: str) -> DataFrame:
    return VO.right_length(_patches(spark, folder))


def explode_voxels(spark: SparkSession, folder: str) -> DataFrame:
    return VO.explode_voxels(_one_per_id(spark, folder))


def mirror_patches(spark: SparkSession, folder: str) -> DataFrame:
    return VO.with_features(_one_per_id(spark, folder), VO.mirror(F.col("features")))


def mirror_patches_zero_center(spark: SparkSession, folder: str) -> DataFrame:
    return VO.with_features(_one_per_id(spark, folder),
                            VO.mirror(F.col("features"), zero_center=True))


def rotate_patches(spark: SparkSession, folder: str, turns: int = 1) -> DataFrame:
    return VO.with_features(_one_per_id(spark, folder), VO.rotate(F.col("features"), turns=turns))


def expand_symmetries(spark: SparkSession, folder: str) -> DataFrame:
    return VO.with_features(_one_per_id(spark, folder), VO.expand_symmetries(F.col("features")))


def evaluate_threshold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Confusion counts of the centre-voxel rule over all usable rows."""
    rows = VO.usable(_patches(spark, folder))
    return VO.evaluate(VO.threshold_predictions(rows, CENTRE_INDEX, CENTRE_THRESHOLD))


# ---------------------------------------------------------------- forests

def _seen(expand: bool) -> Column:
    """What a forest sees of a patch: its values, or those of all its symmetry images."""
    return VO.expand_symmetries(F.col("features")) if expand else F.col("features")


def _expanded(df: DataFrame, expand: bool) -> DataFrame:
    return df.withColumn("features", _seen(expand)) if expand else df


def train_on_split(spark: SparkSession, folder: str, expand: bool = False, **params):
    """Forest trained on the usable rows of the train set (repeats included)."""
    rows = assign_split(VO.usable(_patches(spark, folder)))
    return FO.train_forest(rows.where(F.col("split") == "train"), features=_seen(expand), **params)


def _saved_forest(spark: SparkSession, folder: str, expand: bool = False):
    model = train_on_split(spark, folder, expand)
    path = fresh_dir(spark, "forest")
    FO.save_model(model, path)
    return model, path


def classify(spark: SparkSession, folder: str, expand: bool = False) -> DataFrame:
    """Train, score every usable validate row (repeats too), count errors."""
    model, path = _saved_forest(spark, folder, expand)
    validate = _expanded(assign_split(VO.usable(_patches(spark, folder)))
                         .where(F.col("split") == "validate"), expand)
    scored = FO.predict(model, validate, "hard", FO.leaf_votes(spark, path),
                        keep=("patch_id", "label"))
    return VO.evaluate(scored)


def classify_patches(spark: SparkSession, folder: str) -> DataFrame:
    return classify(spark, folder, expand=False)


def classify_patches_expanded(spark: SparkSession, folder: str) -> DataFrame:
    return classify(spark, folder, expand=True)


def choose_model(patches: DataFrame, path: str, partitions: int = 8, **params) -> DataFrame:
    """Choose between forests on plain and on symmetry-expanded patches; report the chosen one's errors on the test set.

    The three sets are written to folders of their own below ``path``. Both forests are
    trained on the train set and score the validate set; fewer errors decide, a tie
    goes to the plain form. The test set is read only then, by the chosen forest alone,
    so its error is that of data which nothing was decided on. That forest is saved
    at ``<path>/<form>``. Both grow side by side, each from rows in ``partitions`` parts.
    """
    spark = patches.sparkSession
    assign_split(VO.usable(patches)).write.partitionBy("split").parquet(f"{path}/sets")

    def rows(name: str) -> DataFrame:
        return spark.read.schema(VO.usable(patches).schema).parquet(f"{path}/sets/split={name}")

    def errors(form: str, model, name: str) -> tuple[int, int]:
        votes = FO.leaf_votes(spark, f"{path}/{form}")
        scored = VO.evaluate(FO.predict(model, _expanded(rows(name), form == "expanded"), "hard", votes, keep=("patch_id", "label"))).first()
        return scored["n"], scored["errors"]

    def grow(form: str) -> tuple[int, int]:
        model = FO.train_forest(rows("train"), partitions, _seen(form == "expanded"), **params)
        FO.save_model(model, f"{path}/{form}")
        return errors(form, model, "validate")

    forms = ("plain", "expanded")
    with ThreadPool(len(forms)) as pool:
        found = dict(zip(forms, pool.map(inheritable_thread_target(spark)(grow), forms)))
    chosen = min(found, key=lambda form: found[form][1])
    test = errors(chosen, FO.load_model(f"{path}/{chosen}"), "test")
    return spark.createDataFrame([(form, *found[form], form == chosen, *(test if form == chosen else (None, None))) for form in found],
                                 "form string, n_validate long, errors_validate long, chosen boolean, n_test long, errors_test long")


def choose_patch_model(spark: SparkSession, folder: str) -> DataFrame:
    """Whether symmetry expansion helps, decided on the validate set, and the chosen forest's errors on the test set."""
    return choose_model(_patches(spark, folder), fresh_dir(spark, "model-choice"))


def validate_by_scan(patches: DataFrame, path: str, folds: int = 5, partitions: int = 4, **params) -> DataFrame:
    """Errors of forests on scans that they haven't seen: one row per fold of scans.

    Patches of one scan are alike, so a random split tells too little of new scans. Scans
    go to the folds in turn, in ascending order. For each fold, a forest trained on all others
    scores it; the forests are saved below ``path``. Fewer than two scans give no rows.

    The forests grow side by side, each from rows in only ``partitions`` parts: every part
    sends sums for all nodes of all trees, so many parts cost more than they save.
    """
    spark = patches.sparkSession
    rows = VO.usable(patches).dropDuplicates(["patch_id"])
    scans = dense_ids(rows.select("scan_id").distinct(), "scan_id", "place").select("scan_id", (F.col("place") % folds + 1).cast("int").alias("fold"))
    rows.join(scans, "scan_id").write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    sizes = rows.groupBy("fold").agg(F.count_distinct("scan_id").alias("n_scans")).orderBy("fold").collect()

    def score(fold: int, n_scans: int) -> tuple:
        model = FO.train_forest(rows.where(F.col("fold") != fold), partitions, **params)
        FO.save_model(model, f"{path}/fold={fold}")
        scored = FO.predict(model, rows.where(F.col("fold") == fold), "hard", FO.leaf_votes(spark, f"{path}/fold={fold}"))
        return (fold, n_scans, *VO.evaluate(scored).first())

    with ThreadPool(folds) as pool:
        found = pool.starmap(inheritable_thread_target(spark)(score), sizes if len(sizes) > 1 else [])
    return spark.createDataFrame(found, "fold int, n_scans long, n long, errors long, tp long, tn long, fp long, fn long")


def cross_validate_by_scan(spark: SparkSession, folder: str) -> DataFrame:
    """How often the classifier errs on scans it has never seen."""
    return validate_by_scan(_patches(spark, folder), fresh_dir(spark, "scan-folds"))


def train_forest(spark: SparkSession, folder: str) -> DataFrame:
    """Per tree of the trained forest: its node and leaf counts."""
    _, path = _saved_forest(spark, folder)
    nodes = FO.describe_forest(spark, path)
    return nodes.groupBy("tree").agg(F.count("*").alias("nodes"),
                                     F.count_if("is_leaf").alias("leaves"))


def describe_forest(spark: SparkSession, folder: str) -> DataFrame:
    """The trained forest's nodes as a table."""
    _, path = _saved_forest(spark, folder)
    return FO.describe_forest(spark, path)


def _scorable(spark: SparkSession, folder: str) -> DataFrame:
    return VO.valid_patches(_patches(spark, folder))


def predict_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-shaped patch scored by majority of tree votes."""
    model, path = _saved_forest(spark, folder)
    return FO.predict(model, _scorable(spark, folder), "hard", FO.leaf_votes(spark, path)) \
        .select("patch_id", "label", "prediction", "probability")


def predict_patches_soft(spark: SparkSession, folder: str) -> DataFrame:
    """Every well-shaped patch scored by the mean of tree class shares."""
    model = train_on_split(spark, folder)
    return FO.predict(model, _scorable(spark, folder), "soft") \
        .select("patch_id", "label", "prediction", "probability")


def saved_model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions before saving and after loading the model back."""
    model, path = _saved_forest(spark, folder)
    loaded = FO.load_model(path)
    votes = FO.leaf_votes(spark, path)
    rows = _scorable(spark, folder)
    before = FO.predict(model, rows, "hard", votes, keep=("patch_id",))
    after = FO.predict(loaded, rows, "hard", votes, keep=("patch_id",))
    return before.select("patch_id", "prediction").join(
        after.select("patch_id", F.col("prediction").alias("prediction_loaded")), "patch_id")


def score_unlabelled_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Predictions of the saved forest for well-shaped patches without a label."""
    _, path = _saved_forest(spark, folder)
    model = FO.load_model(path)
    rows = _scorable(spark, folder).where(F.col("label").isNull())
    scored = FO.predict(model, rows, "hard", FO.leaf_votes(spark, path),
                        keep=("patch_id", "scan_id"))
    out = fresh_dir(spark, "unlabelled-predictions")
    scored.select("patch_id", "scan_id", "prediction").write.parquet(out)
    return spark.read.parquet(out)


# -------------------------------------------------------------- CSV job

def run_classify(spark: SparkSession, data_path: str, output_path: str,
                 expand: bool = False, partitions: int = FO.PARTITIONS) -> DataFrame:
    """Train on ``<data>/train`` in ``partitions`` parts, evaluate on ``<data>/validate``, save the model."""
    def load(name):
        rows = read_labeled_vectors(spark, f"{data_path}/{name}")
        return VO.usable(rows.withColumn("patch_id", F.lit(None).cast("long")))

    model = FO.train_forest(load("train"), partitions, _seen(expand))
    FO.save_model(model, f"{output_path}/model")
    votes = FO.leaf_votes(spark, f"{output_path}/model")
    metrics = VO.evaluate(FO.predict(model, _expanded(load("validate"), expand), "hard", votes))
    row = metrics.first()
    print("validation rows", row["n"], "errors", row["errors"], "tp", row["tp"], "tn", row["tn"],
          "fp", row["fp"], "fn", row["fn"])
    print(model.toDebugString)
    return metrics


def patches_as_csv(patches: DataFrame) -> DataFrame:
    """Labelled patches as CSV lines (features, then the label)."""
    return labeled_vector_lines(patches.where(F.col("label").isNotNull()))


def main(argv: list[str]) -> int:
    if len(argv) < 3:
        print(__doc__)
        return 2
    spark = build_session("patches")
    if argv[0] == "split":
        run_split(spark, argv[1], argv[2], int(argv[3]) if len(argv) > 3 else SEED)
    elif argv[0] == "classify":
        run_classify(spark, argv[1], argv[2], expand=len(argv) > 3 and argv[3] == "y",
                     partitions=int(argv[4]) if len(argv) > 4 else FO.PARTITIONS)
    else:
        print(__doc__)
        return 2
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
