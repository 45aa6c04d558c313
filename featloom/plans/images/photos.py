"""Preprocessing and classification of variable-size photos stored in one folder per class."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, explode, lit, shiftright, struct, when

from featloom.functions import images
from featloom.functions.arrays import array_sum
from featloom.models.classifiers import MAX_ITERATIONS, Classifier, fit_softmax
from featloom.models.training import array_features
from featloom.operators.encoding import sorted_codes
from featloom.operators.splits import VALIDATION, split_stratified
from featloom.plans import job
from featloom.plans.reporting import score_and_report
from featloom.session import materialize, small_batches, repartition_if_small
from featloom.sources.folders import (
    copy_files,
    file_name,
    list_files,
    get_file_sizes,
    parent_folder,
    write_files,
)
from featloom.sources.tables import load_table
from featloom.sources.workspace import Workspace

PATH = "file_path"
TRAINING = "training"
EXTENSION = ".jpg"
INPUT_SIDE = 28
AUGMENTATION = images.Augmentation()


@dataclass(frozen=True)
class PhotoPreprocessor:
    """Converts a photo to model input by resizing it, normalizing its contrast and extracting edge energies.

    These settings are saved with the model so that inference uses exactly the same preprocessing as training.
    """

    side: int = INPUT_SIDE
    channels: int = 3
    grid: int = 4
    distances: Sequence[int] = (1, 2, 4)

    def resized(self) -> Column:
        """Resize the photo in an ``image_files`` row to the model input size, aliased as ``image``."""
        return images.resize(
            _image_struct(), self.side, self.side, self.channels
        ).alias("image")

    def features(self) -> Column:
        """Extract edge energy ``features`` from the ``image`` column."""
        return array_features(
            images.edge_energies(col("image"), self.grid, self.distances)
        )


@job
def image_resize(
    spark: SparkSession,
    data_dir: str,
    height: int = INPUT_SIDE,
    width: int = INPUT_SIDE,
) -> DataFrame:
    """Resize photos to a fixed three-channel model input size and scale pixel values to [0, 1]."""
    pixels = images.to_unit_values(
        images.resize(_image_struct(), height, width, channels=3)
    )
    label = parent_folder(col(PATH))
    return _load_usable_photos(spark, data_dir).select(
        PATH, label.alias("label"), pixels.alias("pixels")
    )


@job
def image_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize brightness and contrast by standardizing each channel of each photo."""
    return (
        _load_usable_photos(spark, data_dir)
        .withColumn("result", images.standardize(_image_struct()))
        .select(PATH, "result.*")
    )


@job
def image_convolve_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convolve each photo with a 3 x 3 edge filter, then downsample by a factor of 2 with max pooling."""
    edges = images.max_pool(images.convolve(_image_struct()), with_input=True)
    convolved = _load_usable_photos(spark, data_dir).withColumn("edges", edges)
    return convolved.select(
        PATH,
        col("edges.whole").alias("convolved"),
        shiftright("height", 1).alias("pooled_height"),
        shiftright("width", 1).alias("pooled_width"),
        "edges.pooled",
    )


@job
def image_augment(spark: SparkSession, data_dir: str, copies: int = 2) -> DataFrame:
    """Generate augmented copies of each photo with reproducible rotations, shifts, shears, zooms and flips."""
    with_params = _with_augmentation_params(
        _load_usable_photos(spark, data_dir), copies
    )
    pixels = images.to_values(images.warp(_image_struct(), col("draw")))
    return with_params.select(PATH, "copy_no", "draw.*", pixels.alias("pixels"))


@job
def image_folder_split(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Export the photos as files, then copy them into training and validation folders, stratified by class."""
    workspace = Workspace(spark, work_dir)
    files = repartition_if_small(load_table(spark, data_dir, "image_files"), PATH)
    root = workspace.export("photo_folders").publish(
        lambda folder: write_files(files, PATH, "pixel_bytes", folder)
    )
    return split_into_folders(root, workspace, seed=seed, paths=files.select(PATH))


def split_into_folders(
    source_root: str,
    workspace: Workspace,
    train_fraction: float = 0.9,
    seed: int = 42,
    paths: DataFrame | None = None,
) -> DataFrame:
    """Copy the non-empty photos under ``source_root`` into ``split/class`` folders and return the manifest.

    Files are taken from the ``file_path`` column of ``paths``; the folders are listed only if ``paths`` is omitted.
    Each run publishes the ``photo_split`` export to a new folder, so it contains no stale files from earlier splits.
    """
    files = (
        list_files(workspace.spark, source_root)
        if paths is None
        else get_file_sizes(paths, source_root)
    )
    is_empty = col("n_bytes") == 0
    is_photo = col(PATH).endswith(EXTENSION)
    skipped = files.withColumn(
        "reason", when(is_empty, "empty").when(~is_photo, "stray")
    ).dropna()
    workspace.report(
        "skipped_files",
        workspace.table("skipped_files").write(skipped).groupBy("reason").count(),
    )

    valid_photos = files.filter(is_photo & ~is_empty).withColumn(
        "label", parent_folder(col(PATH))
    )
    manifest = materialize(
        split_stratified(
            valid_photos, PATH, "label", train_fraction, seed, (TRAINING, VALIDATION)
        )
        .join(sorted_codes(valid_photos, "label", "class_id"), "label")
        .select(PATH, "label", "class_id", "n_bytes", "split")
        .withColumn(
            "target_path", concat_ws("/", "split", "label", file_name(col(PATH)))
        )
    )
    workspace.export("photo_split").publish(
        lambda folder: copy_files(manifest, source_root, folder)
    )
    workspace.report("files_per_class", manifest.groupBy("split", "label").count())
    return manifest


@job
def image_folder_classifier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    copies: int = 2,
    seed: int = 42,
    iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Classify photos using folder names as labels: split, resize, augment the training set, train and predict."""
    workspace = Workspace(spark, work_dir)
    files = load_table(spark, data_dir, "image_files")
    skip_reason = when(~col(PATH).endswith(EXTENSION), "stray").when(
        ~images.is_usable(_image_struct()), "unusable"
    )
    workspace.report(
        "files", files.groupBy(skip_reason.otherwise("used").alias("verdict")).count()
    )

    scored = train_photo_classifier(
        files, _split_photos(files, seed), workspace, copies, iterations
    )
    return scored.select(PATH, "label", "split", "predicted", "confidence")


@job
def classify_new_photos(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train and save a classifier on the first 90% of each folder's photos, then classify the remaining files."""
    workspace = Workspace(spark, work_dir)
    files = load_table(spark, data_dir, "image_files")
    train = _split_photos(files, seed=None).filter(col("split") == TRAINING)
    train_photo_classifier(files, train, workspace)
    return classify_photos(materialize(files.join(train, PATH, "left_anti")), workspace)


def train_photo_classifier(
    files: DataFrame,
    splits: DataFrame,
    workspace: Workspace,
    copies: int = 2,
    iterations: int = MAX_ITERATIONS,
    preparation: PhotoPreprocessor = PhotoPreprocessor(),
) -> DataFrame:
    """Fit and save a classifier on the training photos and their augmented ``copies``, then score all of ``splits``."""
    valid_photos = repartition_if_small(files, PATH).filter(
        images.is_usable(_image_struct())
    )
    with small_batches(workspace.spark):
        photos = materialize(valid_photos.select(PATH, preparation.resized())).join(
            splits, PATH
        )
        augmented = _with_augmentation_params(
            photos.filter(col("split") == TRAINING), copies
        )
        augmented = augmented.withColumn(
            "image", images.warp(col("image"), col("draw"))
        ).drop("draw")
        all_photos = photos.withColumn("copy_no", lit(0)).unionByName(augmented)
        examples = materialize(
            all_photos.select("*", preparation.features()).drop("image")
        )

    train = examples.filter(col("split") == TRAINING)
    classifier = fit_softmax(
        train, [PATH, "copy_no"], "label", penalty=0.001, iterations=iterations
    )
    originals = examples.filter(col("copy_no") == 0)
    return score_and_report(
        classifier,
        originals,
        "label",
        "split",
        workspace,
        preparation=asdict(preparation),
    )


def classify_photos(files: DataFrame, workspace: Workspace) -> DataFrame:
    """Classify decoded files with the saved model and write the predictions to the ``photo_classes`` table.

    Runs inference only; file and folder names do not affect predictions. ``pixel_mean`` is the resized photo's mean
    pixel value, scaled to [0, 1]. Files without a valid image get a ``status`` of ``unusable`` and null results.
    """
    model_store = workspace.model("classifier")
    version = model_store.version()
    preprocessor = PhotoPreprocessor(**version.notes["preparation"])
    is_usable = images.is_usable(_image_struct())
    photos = (
        repartition_if_small(files, PATH)
        .filter(is_usable)
        .select(PATH, lit("usable").alias("status"), preprocessor.resized())
    )
    n_values = preprocessor.side**2 * preprocessor.channels
    pixel_mean = (
        array_sum(images.to_values(col("image"))) / images.MAX_VALUE / n_values
    ).alias("pixel_mean")
    examples = photos.select(PATH, "status", pixel_mean, preprocessor.features())
    predictions = Classifier.load(model_store, version.number).label_new(examples)
    rejected = files.filter(~is_usable).select(PATH, lit("unusable").alias("status"))
    results = predictions.unionByName(rejected, allowMissingColumns=True)
    return workspace.table("photo_classes").write(results, model_version=version.number)


def _split_photos(files: DataFrame, seed: int | None) -> DataFrame:
    photos = files.filter(
        col(PATH).endswith(EXTENSION) & images.is_usable(_image_struct())
    )
    labels = photos.select(PATH, parent_folder(col(PATH)).alias("label"))
    return materialize(
        split_stratified(labels, PATH, "label", 0.9, seed, (TRAINING, VALIDATION))
    )


def _image_struct() -> Column:
    return struct("height", "width", "channels", "pixel_bytes")


def _load_usable_photos(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        load_table(spark, data_dir, "image_files"), PATH
    ).filter(images.is_usable(_image_struct()))


def _with_augmentation_params(photos: DataFrame, copies: int) -> DataFrame:
    replicated = photos.withColumn(
        "copy_no", explode(lit(list(range(1, copies + 1))).cast("array<int>"))
    )
    return replicated.withColumn("draw", AUGMENTATION.draw(PATH, "copy_no"))
