"""Test that file formats round-trip and that outputs change only when a new version is published."""

import json
from types import SimpleNamespace

import pytest

from featloom.__main__ import main, run_job
from featloom.plans import all_jobs
from featloom.session import shared_dir, create_small_dataframe
from featloom.sources.folders import write_files
from featloom.sources.text_files import (
    read_json_arrays,
    read_lines,
    write_json_arrays,
    write_lines,
)
from tests.awkward_tables import EDGE_CASE_TEXTS
from tests.support import assert_same_rows

# Synthetic edge-case strings that stress quoting, escaping and encoding.
TEXTS = [
    "carriage\rreturn first",
    *EDGE_CASE_TEXTS,
    '"',
    '""',
    "\\",
    "nul\x00byte",
    "\ufeffmarked",
    "null",
    "\n",
]


@pytest.fixture
def texts(spark):
    return create_small_dataframe(
        spark, enumerate(TEXTS), "id BIGINT, text STRING"
    ).coalesce(1)


def test_each_json_file_is_one_array(spark, texts, tmp_path):
    write_json_arrays(texts, "id", str(tmp_path / "out"), records_per_file=3)
    arrays = [
        json.loads(file.read_bytes()) for file in (tmp_path / "out").glob("part-*")
    ]
    assert len(arrays) > 1 and sum(map(len, arrays)) == len(TEXTS)
    assert_same_rows(
        read_json_arrays(spark, str(tmp_path / "out"), "id BIGINT, text STRING"), texts
    )


def test_each_text_is_written_as_one_line(spark, texts, tmp_path):
    write_lines(texts, "text", str(tmp_path / "out"))
    lines = [
        row.text.strip(" ")
        for row in read_lines(spark, str(tmp_path / "out")).collect()
    ]
    assert lines == [(text or "").replace("\n", " ").strip(" ") for text in TEXTS]


def test_write_files_rejects_path_traversal(spark, tmp_path):
    files_df = create_small_dataframe(
        spark, [("../escaped", b"x")], "path STRING, content BINARY"
    )
    with pytest.raises(Exception, match="leads out of its folder"):
        write_files(files_df, "path", "content", str(tmp_path / "out"))


def test_overwriting_table_keeps_earlier_versions_readable(spark, workspace):
    table = workspace.table("numbers")
    assert table.read_as("id BIGINT").isEmpty()
    first_version_df = table.write(spark.range(3), source="first")
    table.write(spark.range(5))
    assert (first_version_df.count(), table.read(1).count(), table.read().count()) == (
        3,
        3,
        5,
    )
    assert table.roll_back(1).notes == {"source": "first", "restored_from": 1}
    assert table.read().count() == 3
    with pytest.raises(LookupError):
        table.read(9)


def test_resolves_latest_of_many_versions(workspace):
    registry = workspace.model("counter")
    assert [registry.record(step=step).number for step in range(18)] == list(
        range(1, 19)
    )
    assert registry.notes() == {"step": 17}


def test_shared_dir_uses_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in shared_dir(spark)


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(cluster_session)


def test_command_line_lists_and_runs_jobs(spark, tables, workspace, capsys):
    main(["list"])
    assert [
        line.split(":")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(all_jobs())
    assert (
        spark.read.parquet(
            run_job(spark, all_jobs()["profile_columns"], tables, workspace.root)
        ).count()
        == 6
    )
