"""Test that streaming results match batch results regardless of micro-batch boundaries, restarts and replays."""

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, to_date

from featloom.sources.tables import load_table
from featloom.streaming import posts, requests, requests_sql, sales, sales_sql
from featloom.streaming.arrivals import run_available_now, read_file_stream
from tests.support import assert_close, assert_same_rows, frame, read_rows, run_sql
from tests.test_text import expected_logistic_probabilities, split_words


def deliver_with_crashes(df, table_name, input_dir, workspace, make_writer):
    """Stream the rows in two halves. After each, delete the latest checkpoint commit and restart to force a replay."""
    for half in (0, 1):
        df.where(pmod(F.hash(*df.columns), lit(2)) == half).repartition(2).write.mode(
            "append"
        ).parquet(input_dir)
        run_available_now(
            make_writer(
                read_file_stream(
                    df.sparkSession, input_dir, table_name, files_per_batch=1
                )
            )
        )
        last_commit = max(
            Path(workspace.root).glob("streams/*/commits/[0-9]*"),
            key=lambda file: int(file.name),
        )
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()
    run_available_now(
        make_writer(
            read_file_stream(df.sparkSession, input_dir, table_name, files_per_batch=1)
        )
    )


def test_validation_writes_rows_exactly_once(spark, tables, workspace, tmp_path):
    sales_df = load_table(spark, tables, "daily_sales")
    deliver_with_crashes(
        sales_df,
        "daily_sales",
        str(tmp_path / "in"),
        workspace,
        lambda s: sales.validation_writer(s, workspace),
    )
    assert_same_rows(
        sales.checked_sales(workspace), run_sql(tables, sales_sql.CHECKED_SALES)
    )


def test_monthly_features_survive_restarts(spark, tables, workspace, tmp_path):
    sales_df = load_table(spark, tables, "daily_sales")
    deliver_with_crashes(
        sales_df,
        "daily_sales",
        str(tmp_path / "in"),
        workspace,
        lambda s: sales.monthly_features_writer(s, workspace),
    )
    table = workspace.table("monthly_features")
    assert [version.notes["batch"] for version in table.history()] == [0, 1, 2, 3]
    assert_same_rows(
        sales.read_monthly_features(table), run_sql(tables, sales_sql.MONTHLY_FEATURES)
    )


def test_late_arriving_sale_does_not_rewrite_existing_parts(spark, tables, workspace):
    sales_df = load_table(spark, tables, "daily_sales")
    table = workspace.table("monthly_features")
    sales.upsert_monthly_features(table, sales_df, 0)
    snapshot_df = sales.read_monthly_features(table)
    sales.upsert_monthly_features(
        table, sales_df.where("date_block_num = 2").limit(1), 1
    )
    parts_before, parts_after = (version.parts for version in table.history())
    assert (
        parts_before.items() < parts_after.items()
        and table.read(parts=[1]).count() == 1
    )
    assert snapshot_df.agg(F.sum("n_rows")).first()[0] == sales_df.count()
    assert sales.read_monthly_features(table).count() == snapshot_df.count()


def test_compaction_bounds_part_count_and_write_amplification(spark, workspace):
    table, max_parts = workspace.table("numbers"), 0
    for batch_id in range(17):
        for _ in range(2):
            table.append_batch(spark.range(batch_id, batch_id + 1, 1, 1), batch_id)
        max_parts = max(max_parts, len(table.version().parts))
    assert sorted(row.id for row in table.read().collect()) == list(range(17))
    assert (max_parts, len(table.version().parts)) == (6, 2)
    assert spark.read.parquet(f"{table.root}/data-*").count() <= 3 * 17


def test_multi_file_table_is_streamed_in_place(spark, tables, workspace, tmp_path):
    load_table(spark, tables, "daily_sales").repartition(5).write.parquet(
        str(tmp_path / "daily_sales.parquet")
    )
    result = sales.stream_monthly_features(spark, str(tmp_path), workspace.root)
    assert_same_rows(result, run_sql(tables, sales_sql.MONTHLY_FEATURES))
    assert (
        workspace.export("daily_sales_arrivals").latest(),
        workspace.table("monthly_features").latest(),
    ) == (0, 3)


def test_drift_monitor_counts_requests_exactly_once(spark, tables, workspace, tmp_path):
    requests_df = load_table(spark, tables, "access_requests")
    is_monitored = to_date("requested_at") >= requests.MONITOR_FROM
    baseline = requests.DriftBaseline.of(
        requests.request_counts(requests_df.where(~is_monitored))
    )
    deliver_with_crashes(
        requests_df.where(is_monitored),
        "access_requests",
        str(tmp_path / "in"),
        workspace,
        lambda stream: requests.drift_writer(stream, baseline, workspace),
    )
    assert_same_rows(
        workspace.table("daily_drift").read_as(requests.DAILY_SCHEMA),
        run_sql(tables, requests_sql.DAILY_DRIFT),
    )


def test_drift_without_a_baseline(spark, tables):
    result = requests.stream_drift_monitor(
        spark, tables, monitor_from=datetime(2000, 1, 1).date()
    ).toPandas()
    assert result[["rate_change", "division_distance"]].isna().all(axis=None)
    assert (
        result.n_unseen.sum()
        == result.n_requests.sum()
        == len(read_rows(tables, "access_requests"))
    )


@pytest.fixture(scope="module")
def expected_scores(tables):
    rows = sorted(read_rows(tables, "short_posts"), key=lambda post: post["line_id"])
    scoring_posts = [post for post in rows if post["posted_at"] >= datetime(2015, 4, 1)]
    train = [
        post
        for post in rows
        if post["posted_at"] < datetime(2015, 4, 1) and post["polarity"] in ("0", "4")
    ]
    class_word_counts = [
        Counter(
            w
            for post in train
            if post["polarity"] == label
            for w in split_words(post["text"])
        )
        for label in "40"
    ]

    def featurize(records):
        return [
            [
                sum(counts[word] for word in set(split_words(post["text"])))
                for counts in class_word_counts
            ]
            for post in records
        ]

    probabilities = expected_logistic_probabilities(
        featurize(train),
        [post["polarity"] == "4" for post in train],
        featurize(scoring_posts),
    )
    return [
        (post["line_id"], *features, p)
        for post, features, p in zip(
            scoring_posts, featurize(scoring_posts), probabilities
        )
    ]


def test_streamed_posts_are_scored_with_saved_model(spark, tables, expected_scores):
    assert_close(
        frame(posts.stream_score_posts(spark, tables), "line_id"), expected_scores, 1e-4
    )


def test_restart_does_not_duplicate_post_scores(spark, tables, workspace, tmp_path):
    posts_df = load_table(spark, tables, "short_posts")
    model = posts.SentimentModel.fit(posts_df)
    model.save(workspace)
    deliver_with_crashes(
        posts_df,
        "short_posts",
        str(tmp_path / "in"),
        workspace,
        lambda s: posts.scoring_writer(s, workspace),
    )
    assert_same_rows(
        workspace.table("post_scores").read_as(posts.SCORES_SCHEMA),
        model.score(posts_df),
    )
