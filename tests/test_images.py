"""Test image transforms against per-pixel reference implementations, plus folder handling and classifiers."""

import math
from collections import Counter
from fractions import Fraction
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id
from featloom.plans.images import photos
from featloom.sources import folders
from featloom.sources.tables import load_table
from tests.support import assert_close, data_dir, frame, read_rows, collect_records


@pytest.fixture(scope="module")
def usable(tables):
    images_by_path = {}
    for row in read_rows(tables, "image_files"):
        shape = [row[name] or 0 for name in ("height", "width", "channels")]
        if (
            min(shape) > 0
            and shape[2] in (1, 3)
            and len(row["pixel_bytes"]) == math.prod(shape)
        ):
            images_by_path[row["file_path"]] = np.array(
                list(row["pixel_bytes"])
            ).reshape(shape)
    return images_by_path


def pair_with_source_images(result, images_by_path, copies=1):
    rows = collect_records(result)
    assert Counter(row["file_path"] for row in rows) == dict.fromkeys(
        images_by_path, copies
    )
    return [(row, images_by_path[row["file_path"]]) for row in rows]


def expected_edges_and_max_pool(image):
    edges = image.copy()
    for y in range(1, image.shape[0] - 1):
        for x in range(1, image.shape[1] - 1):
            neighbor_sum = (
                image[y - 1, x] + image[y + 1, x] + image[y, x - 1] + image[y, x + 1]
            )
            edges[y, x] = np.clip(neighbor_sum - 4 * image[y, x], 0, 255)
    blocks = np.ndindex(image.shape[0] // 2, image.shape[1] // 2)
    return edges, np.ravel(
        [
            edges[2 * y : 2 * y + 2, 2 * x : 2 * x + 2].max(axis=(0, 1))
            for y, x in blocks
        ]
    )


def test_resize(spark, tables, usable):
    for row, image in pair_with_source_images(
        photos.image_resize(spark, tables), usable
    ):
        height, width, channels = image.shape
        expected = [
            image[(2 * y + 1) * height // 56, (2 * x + 1) * width // 56, c % channels]
            for y, x, c in np.ndindex(28, 28, 3)
        ]
        assert_close(row["pixels"], np.divide(expected, 255), 1e-7)
        assert row["label"] == row["file_path"].split("/")[1]


def test_standardize(spark, tables, usable):
    for row, image in pair_with_source_images(
        photos.image_standardize(spark, tables), usable
    ):
        channels = image.shape[2]
        for channel in range(channels):
            values = image[..., channel].ravel()
            expected = (
                np.clip(64 * (values - values.mean()) / values.std() + 128, 0, 255)
                if np.ptp(values)
                else 128
            )
            assert_close(row["pixels"][channel::channels], expected)
            assert_close(
                [row["channel_means"][channel], row["channel_sds"][channel]],
                [values.mean(), values.std()],
            )


def test_convolve_and_pool(spark, tables, usable):
    for row, image in pair_with_source_images(
        photos.image_convolve_pool(spark, tables), usable
    ):
        edges, pooled = expected_edges_and_max_pool(image)
        assert (row["convolved"], row["pooled"]) == (
            edges.ravel().tolist(),
            pooled.tolist(),
        )
        assert (row["pooled_height"], row["pooled_width"]) == (
            image.shape[0] // 2,
            image.shape[1] // 2,
        )


def test_augmented_pixels_match_sampled_parameters(spark, tables, usable):
    pairs = pair_with_source_images(
        photos.image_augment(spark, tables), usable, copies=2
    )
    for row, image in pairs:
        height, width, _ = image.shape
        angle = math.radians(row["angle"])
        shear = math.radians(row["shear"])
        expected = []
        for y, x in np.ndindex(height, width):
            r = y - (height - 1) / 2
            c = (x - (width - 1) / 2) * (-1 if row["flipped"] else 1)
            u = (
                row["zoom_y"] * r
                - math.sin(shear) * row["zoom_x"] * c
                + row["shift_y"] * height
            )
            v = math.cos(shear) * row["zoom_x"] * c + row["shift_x"] * width
            source = (
                complex(u, v) * complex(math.cos(angle), math.sin(angle))
                + complex(height - 1, width - 1) / 2
            )
            expected.extend(
                image[
                    min(max(round(source.real), 0), height - 1),
                    min(max(round(source.imag), 0), width - 1),
                ]
            )
        assert row["pixels"] == expected

    sampled_params = frame(photos.image_augment(spark, tables).drop("pixels"), "angle")
    assert list(sampled_params.angle) == sorted({row["angle"] for row, _ in pairs})
    for name, (centre, max_delta) in {
        "angle": (0, 40),
        "shear": (0, 0.2),
        "shift_x": (0, 0.2),
        "zoom_y": (1, 0.2),
    }.items():
        assert (
            0.8 * max_delta < (sampled_params[name] - centre).abs().max() <= max_delta
        )
    assert 0.25 < sampled_params.flipped.mean() < 0.75


def test_folder_split_overwrites_previous_output(spark, tables, workspace):
    contents = {
        row["file_path"]: row["pixel_bytes"] for row in read_rows(tables, "image_files")
    }
    valid_paths = sorted(
        path for path, content in contents.items() if content and path.endswith(".jpg")
    )
    previous = frame(
        photos.image_folder_split(spark, tables, workspace.root, seed=1), "file_path"
    )
    result = frame(
        photos.split_into_folders(
            workspace.export("photo_folders").path(), workspace, seed=2
        ),
        "file_path",
    )
    assert list(result.file_path) == valid_paths and not result.split.equals(
        previous.split
    )
    assert list(result.class_id) == [
        sorted(set(result.label)).index(label) for label in result.label
    ]
    for _, rows in result.groupby("label"):
        assert (rows.split == "training").sum() == round(Fraction(9, 10) * len(rows))

    root = Path(workspace.export("photo_split").path())
    copies = {
        str(file.relative_to(root)): file.read_bytes()
        for file in root.rglob("*")
        if file.is_file()
    }
    assert copies == {
        row.target_path: contents[row.file_path] for row in result.itertuples()
    }
    skipped_counts = {
        row["reason"]: row["count"] for row in workspace.read_report("skipped_files")
    }
    assert skipped_counts["empty"] == sum(not content for content in contents.values())


def test_every_usable_photo_is_classified(spark, tables, usable):
    result = frame(photos.image_folder_classifier(spark, tables), "file_path")
    assert list(result.file_path) == sorted(
        path for path in usable if path.endswith(".jpg")
    )
    assert (
        result.predicted.isin(result.label).all()
        and result.confidence.between(0, 1).all()
    )


def test_saved_model_reproduces_training_scores_and_classifies_new_photos(
    spark, tables, usable, workspace
):
    trained = frame(
        photos.image_folder_classifier(spark, tables, workspace.root), "file_path"
    )
    files_df = load_table(spark, tables, "image_files")
    reloaded = (
        photos.classify_photos(files_df, workspace)
        .toPandas()
        .set_index("file_path")
        .loc[trained.file_path]
    )
    assert list(reloaded.predicted) == list(trained.predicted)
    assert_close(reloaded.probabilities.map(max), trained.confidence)

    train_paths = set()
    for _, paths in trained.groupby("label").file_path:
        train_paths |= set(paths[: round(Fraction(9, 10) * len(paths))])
    means = {
        row["file_path"]: np.mean(row["pixels"])
        for row in collect_records(photos.image_resize(spark, tables))
    }
    result = frame(photos.classify_new_photos(spark, tables), "file_path")
    assert (
        set(result.file_path)
        == {row.file_path for row in files_df.collect()} - train_paths
    )
    assert (
        list(result.status == "usable")
        == list(result.file_path.isin(usable))
        == list(result.predicted.notna())
    )
    assert_close(result.pixel_mean, result.file_path.map(means), 1e-6)


def test_file_listing_is_batched_and_distributed_across_tasks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "ENTRIES_PER_BATCH", 7)
    (tmp_path / "only").mkdir()
    for size in range(100):
        (tmp_path / "only" / f"_{size}").write_bytes(bytes(size))
    files_df = folders.list_files(spark, str(tmp_path))
    assert dict(files_df.collect()) == {f"only/_{size}": size for size in range(100)}
    assert (
        files_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 25
    )


def test_known_paths_are_split_without_listing_a_folder(
    spark, tables, workspace, monkeypatch
):
    with monkeypatch.context() as patch:
        patch.setattr(
            photos, "list_files", lambda *_: pytest.fail("a folder was listed")
        )
        manifest_split = collect_records(
            photos.image_folder_split(spark, tables, workspace.root), "file_path"
        )
    root = f"{workspace.root}/unlisted"
    folders.write_files(
        load_table(spark, tables, "image_files"), "file_path", "pixel_bytes", root
    )
    assert manifest_split == collect_records(
        photos.split_into_folders(root, workspace), "file_path"
    )


def test_get_file_sizes_distributes_manifest_and_rejects_missing_files(spark, tmp_path):
    for size in range(100):
        (tmp_path / f"_{size}").write_bytes(bytes(size))
    sizes_df = folders.get_file_sizes(
        spark.range(200).selectExpr("concat('_', id % 100) AS file_path"), str(tmp_path)
    )
    assert sorted(sizes_df.collect()) == sorted(
        (f"_{size}", size) for size in range(100)
    )
    assert (
        sizes_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 40
    )
    with pytest.raises(PythonException, match="not a file"):
        folders.get_file_sizes(spark.sql("SELECT 'absent' AS file_path"), str(tmp_path))


@pytest.mark.parametrize(
    ("job", "held_out", "least_accuracy"),
    [
        (photos.image_folder_classifier, "split = 'validation'", 0.75),
    ],
)
def test_held_out_accuracy(spark, job, held_out, least_accuracy):
    result = (
        job(spark, data_dir("sf0.1")).where(held_out).dropna(subset="label").toPandas()
    )
    assert (result.label == result.predicted).mean() >= least_accuracy
