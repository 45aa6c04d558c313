"""Test approval model training, run comparison and early stopping."""

from dataclasses import replace
from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassificationModel
from featloom.plans.access import approval
from featloom.session import map_concurrently
from featloom.sources.tables import load_table
from tests.support import assert_close, assert_same_rows, frame, read_rows


def log_loss(labels, probabilities):
    return -np.mean(
        np.log(np.where(np.equal(labels, 1), probabilities, 1 - probabilities))
    )


@pytest.fixture(scope="module")
def constant_loss(tables):
    """Return the validation log loss of a baseline that always predicts the training approval rate."""
    requests = sorted(
        read_rows(tables, "access_requests"), key=lambda row: row["request_id"]
    )
    labels = [row["approved"] for row in requests if row["approved"] is not None]
    train_size = len(labels) * 4 // 5
    return log_loss(labels[train_size:], np.mean(labels[:train_size]))


def test_model_beats_baseline_and_is_reproducible(
    spark, tables, workspace, constant_loss
):
    train = partial(approval.access_approval_model, spark, tables)
    scored_df, rerun_df = map_concurrently(spark, train, [workspace.root, None])
    result = frame(scored_df, "request_id")
    assert len(result) == len(read_rows(tables, "access_requests"))
    assert result.probability.between(0, 1, inclusive="neither").all()
    assert (result.predicted == (result.probability > 0.5)).all()
    assert ((result.split == "undecided") == result.approved.isna()).all()

    held_out = result[result.split == "validation"]
    assert log_loss(held_out.approved, held_out.probability) < constant_loss
    assert_close(
        workspace.read_report("validation")[0]["log_loss"],
        log_loss(held_out.approved, held_out.probability),
    )
    assert_same_rows(rerun_df, scored_df)

    non_train_df = scored_df.filter("split <> 'train'").select(
        "request_id", "probability"
    )
    requests_df = load_table(spark, tables, "access_requests").join(
        non_train_df, "request_id", "left_semi"
    )
    assert_same_rows(
        approval.ApprovalModel.load(workspace).score(requests_df), non_train_df
    )


def test_runs_are_summarised_per_learning_rate(spark, tables, constant_loss):
    result = frame(approval.compare_runs(spark, tables), "learning_rate", "seed")
    assert (
        list(result.n_runs) == [1] + [10] * 10 + [1]
        and result.best_logloss.nunique() == 12
    )
    assert (result.best_logloss < constant_loss).all()
    for _, runs in result.groupby("learning_rate"):
        assert_close(runs.mean_logloss, runs.best_logloss.mean())
        assert_close(runs.sd_logloss, runs.best_logloss.std(ddof=0))


def test_saved_model_ends_at_best_iteration(spark, tables, workspace):
    short_run = replace(approval.MONITORED_RUN, max_trees=15)
    history = frame(
        approval.best_iteration(spark, tables, workspace.root, short_run), "round_no"
    )
    assert (
        list(history.round_no) == list(range(1, 16))
        and (history.valid_logloss > 0).all()
    )
    best_index = history.valid_accuracy.idxmax()
    assert list(np.flatnonzero(history.is_best)) == [best_index]
    assert list(np.flatnonzero(history.threshold_stop)) == list(
        np.flatnonzero(history.valid_accuracy > 0.8)[:1]
    )
    assert (
        GBTClassificationModel.load(workspace.model("approval").path()).getNumTrees
        == best_index + 1
    )
