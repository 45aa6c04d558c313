"""Test that per-task memory stays bounded and that shuffles and recomputation stay proportional to input size."""

import re
import tracemalloc
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, spark_partition_id

from featloom import session
from featloom.models import seasonal_arima
from featloom.operators import language_model, panel
from featloom.operators.joins import BROADCAST_SETTING
from featloom.plans.images import photos
from featloom.plans.quality import checks, checks_sql
from featloom.plans.retail import encodings, encodings_sql
from featloom.plans.text import vectors
from featloom.session import create_small_dataframe
from featloom.sources.tables import load_table
from tests.support import (
    assert_close,
    assert_same_rows,
    final_plan,
    frame,
    run_sql,
    write_tables,
)


def assert_balanced_and_correct(result, expected):
    """Assert that the rows match and that every partition holds less than an eighth of them.

    With only the session's four shuffle partitions, the largest would hold at least a quarter.
    """
    with_partition_id = result.withColumn("task", spark_partition_id()).toArrow()
    assert np.bincount(with_partition_id["task"]).max() < with_partition_id.num_rows / 8
    assert_same_rows(with_partition_id.drop_columns("task"), expected)


@pytest.fixture
def retail(spark, tmp_path, monkeypatch):
    """Write retail tables whose 300-item panel is 20 times the per-task sort budget."""
    units = np.random.default_rng(2).poisson(0.7, (15, 4, 300))
    monkeypatch.setattr(session, "TASK_BYTES", units.size * panel.PANEL_ROW_BYTES // 20)
    return write_tables(
        tmp_path,
        daily_sales=[
            (None, t, 20 + shop, item, 1.0, float(n))
            for (t, shop, item), n in np.ndenumerate(units)
            if n
        ],
        shops=[(20 + shop, f"Town{shop % 2} mall") for shop in range(4)],
        catalog_items=[(item, "item", item % 3) for item in range(300)],
        item_categories=[(0, "games - new"), (1, "games - used")],
        scoring_keys=[(item, 20, item) for item in range(50)],
    )


@pytest.fixture
def grey_photos(spark, tmp_path, monkeypatch):
    """Write photos where photo n has grey level n, and make Arrow UDFs fail on output batches over 10 MB."""
    original_arrow_udf = arrow_udf

    def size_limited_udf(func, return_type):
        def wrapper(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for output_batch in func(batches):
                if output_batch.nbytes > 10 << 20:
                    raise MemoryError(f"{output_batch.nbytes} bytes at once")
                yield output_batch

        return original_arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", size_limited_udf)
    rows = [
        (f"{n % 2}/{n:03}.jpg", 200, 100 + n % 3, 3, bytes([n]) * 600 * (100 + n % 3))
        for n in range(200)
    ]
    return write_tables(tmp_path, image_files=rows)


def test_image_standardize_limits_output_batch_size(spark, grey_photos):
    result = photos.image_standardize(spark, grey_photos).selectExpr(
        "file_path", "channel_means[0] AS shade"
    )
    assert_shades_match_file_names(result)


def assert_shades_match_file_names(result, copies=1):
    rows = frame(result, "file_path")
    assert len(rows) == 200 * copies
    assert_close(rows.shade, rows.file_path.str[2:5].astype(int), 1e-6)


def test_embedding_pooling_avoids_explode(spark, tables, request):
    pooled_df = vectors.pool_embeddings(spark, tables)
    assert "Generate" not in final_plan(pooled_df)
    baseline = pooled_df.toArrow()
    request.getfixturevalue("as_if_large")
    assert_same_rows(baseline, vectors.pool_embeddings(spark, tables))


def test_image_resize_limits_output_batch_size(spark, grey_photos):
    result = photos.image_resize(spark, grey_photos, 160, 160)
    assert_shades_match_file_names(
        result.selectExpr("file_path", "pixels[0] * 255 AS shade")
    )


def test_image_convolve_pool_limits_output_batch_size(spark, grey_photos):
    result = photos.image_convolve_pool(spark, grey_photos)
    assert_shades_match_file_names(
        result.selectExpr("file_path", "(convolved[0] + pooled[0]) / 2 AS shade")
    )


def assert_search_parallelism_increases(job, spark, tables, monkeypatch):
    expected = job(spark, tables).toArrow()
    monkeypatch.setattr(
        session, "TASK_BYTES", load_table(spark, tables, "pixel_rows").count() * 784
    )
    result = job(spark, tables)
    assert (
        min(
            map(
                int,
                re.findall(
                    r"resident_part#\d+L?, (\d+)\), REPARTITION", final_plan(result)
                ),
            )
        )
        > 4
    )
    assert_same_rows(result, expected)


def assert_few_shuffled_steps(spark, configure, monkeypatch, top_k, num_seeds):
    # Synthetic corpus: each of many rare words leads to a short cycle of common words or to a word with no successor.
    lines = [[f"rare{n}", "a" if n % 9 else "end"] for n in range(600)] + [
        list("abcabacba")
    ]
    transitions_df = language_model.top_next_words(
        create_small_dataframe(spark, zip(lines), "words ARRAY<STRING>"), top_k
    )
    seeds = [(n, [f"rare{n}"]) for n in range(num_seeds)] + [
        (-1, []),
        (-2, ["unknown"]),
    ]
    seeds = create_small_dataframe(spark, seeds, "id BIGINT, words ARRAY<STRING>")
    expected = language_model.generate_continuations(
        seeds, "id", transitions_df, 20
    ).toArrow()

    shuffle_calls = []
    original_take_moves = language_model.take_moves
    monkeypatch.setattr(
        language_model,
        "take_moves",
        lambda *args: shuffle_calls.append(1) or original_take_moves(*args),
    )
    configure({BROADCAST_SETTING: "2000"})
    assert_same_rows(
        language_model.generate_continuations(seeds, "id", transitions_df, 20), expected
    )
    assert len(shuffle_calls) == (2 if num_seeds > 200 else 0)


@pytest.mark.parametrize("seeded", [20, 600])
def test_sampled_generation_stops_shuffling_once_reachable_model_is_small(
    spark, configure, monkeypatch, seeded
):
    assert_few_shuffled_steps(spark, configure, monkeypatch, 3, seeded)


def test_series_batches_cover_each_series_once_within_matrix_size_limit():
    series_pdf = pd.DataFrame(
        {"values": [np.zeros(20 + n % 30) for n in range(10_000)]}
    )
    batches = list(seasonal_arima._batch_series_by_length(series_pdf))
    assert sorted(pd.concat(batches).index) == list(series_pdf.index)
    assert (
        max(len(batch) * max(map(len, batch["values"])) for batch in batches)
        <= seasonal_arima.MAX_MATRIX_VALUES
    )


def test_greedy_generation_stops_shuffling_once_reachable_model_is_small(
    spark, configure, monkeypatch
):
    assert_few_shuffled_steps(spark, configure, monkeypatch, 1, 600)


def test_image_classifier_preprocessing_limits_output_batch_size(spark, grey_photos):
    scored = frame(
        photos.image_folder_classifier(spark, grey_photos, iterations=2), "file_path"
    )
    assert (
        list(scored.label) == ["0"] * 100 + ["1"] * 100
        and scored.confidence.between(0, 1).all()
    )


def test_validate_sales_repartitions_before_aggregating(spark, tables, monkeypatch):
    monkeypatch.setattr(
        session, "TASK_BYTES", load_table(spark, tables, "daily_sales").count() * 8
    )
    result = checks.validate_sales(spark, tables)
    pre_shuffle_plan = (
        final_plan(result).split(", 20), REPARTITION_BY_NUM")[1].split("FileScan")[0]
    )
    assert "Aggregate" not in pre_shuffle_plan
    assert_same_rows(result, run_sql(tables, checks_sql.RULE_FAILURES))


def test_image_augment_limits_output_batch_size(spark, grey_photos):
    result = photos.image_augment(spark, grey_photos)
    assert_shades_match_file_names(
        result.selectExpr("file_path", "pixels[0] AS shade"), copies=2
    )


def test_target_encoding_limits_partition_size(spark, retail):
    assert_balanced_and_correct(
        encodings.target_encodings(spark, retail),
        run_sql(retail, encodings_sql.TARGET_ENCODINGS),
    )


@pytest.fixture
def outside_spark(monkeypatch):
    """Patch ``arrow_udf`` so image transforms run locally on one Arrow batch and return their output batches."""
    monkeypatch.setattr(
        F, "arrow_udf", lambda func, _: lambda *batch: list(func(iter([batch])))
    )


def test_image_convolve_pool_uses_one_python_worker_per_task(spark, tables):
    assert (
        final_plan(photos.image_convolve_pool(spark, tables)).count("ArrowEvalPython")
        == 1
    )


def test_large_model_generation_avoids_per_word_iteration_on_long_chains(
    spark, configure, monkeypatch
):
    # Synthetic corpus: each of many rare words leads to the same long sentence.
    sentence = [f"w{n}" for n in range(40)]
    lines = [[f"rare{n}", "w0"] for n in range(600)] + [sentence]
    transitions_df = language_model.top_next_words(
        create_small_dataframe(spark, zip(lines), "words ARRAY<STRING>"), 1
    )
    seeds = create_small_dataframe(
        spark, [(0, ["rare7"]), (1, ["w30"])], "id BIGINT, words ARRAY<STRING>"
    )
    measure_calls = []
    original_measure = language_model.measure
    monkeypatch.setattr(
        language_model,
        "measure",
        lambda *args, **kwargs: measure_calls.append(1)
        or original_measure(*args, **kwargs),
    )
    configure({BROADCAST_SETTING: "2000"})
    continuations = frame(
        language_model.generate_continuations(seeds, "id", transitions_df, 30), "id"
    ).added
    assert (
        list(map(list, continuations)) == [sentence[:30], sentence[31:]]
        and len(measure_calls) < 12
    )


def test_image_classifier_limits_input_batch_size(spark, tmp_path, monkeypatch):
    original_arrow_udf = arrow_udf
    original_max_bytes = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")

    def check_batch_size(batch):
        if (size := (batch[0] if isinstance(batch, tuple) else batch).nbytes) > 3 << 20:
            raise MemoryError(f"{size} bytes at once")
        return batch

    def size_limited_udf(func, return_type):
        def wrapper(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from func(map(check_batch_size, batches))

        return original_arrow_udf(wrapper, return_type)

    monkeypatch.setattr(F, "arrow_udf", size_limited_udf)
    rows = [(f"{n % 2}/{n}.jpg", 300, 200, 3, bytes([n]) * 180_000) for n in range(120)]
    assert (
        photos.image_folder_classifier(
            spark, write_tables(tmp_path, image_files=rows), iterations=1
        ).count()
        == 120
    )
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
        == original_max_bytes
    )
