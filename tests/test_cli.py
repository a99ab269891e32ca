from pathlib import Path

import pytest

from tests.datasets import Interaction
from tests.support import assert_matches_sql, assert_rows_equal
from tillscope.cli import main
from tillscope.plans import funnels, loading, nightly, streams
from tillscope.plans.catalogue import catalogue
from tillscope.plans.inputs import csv_exports
from tillscope.sources.csv import HEADER


@pytest.fixture
def history(small_dir):
    return f"{small_dir}/interactions.parquet"


@pytest.fixture
def uploads(small_dir):
    return f"{small_dir}/interaction_uploads.parquet"


@pytest.fixture
def exported(spark, tmp_path):
    """Return a function that runs a command with ``--export`` and reads back the output."""

    def run_command(*argv):
        main([*argv, "--export", str(tmp_path / "export")])
        return spark.read.parquet(str(tmp_path / "export"))

    return run_command


def test_every_query_is_listed_with_its_purpose(capsys):
    main(["queries"])
    listed = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert listed == {name: query.purpose for name, query in catalogue().items()}


def test_unknown_query_is_rejected(small_dir):
    with pytest.raises(SystemExit, match="2"):
        main(["query", "no_such_query", small_dir])


def test_query(exported, small_dir):
    result = exported("query", "time_conversion", small_dir)
    assert_matches_sql(result, small_dir, funnels.TIME_CONVERSION_SQL)


def test_load_apply_and_show(exported, small_dir, history, uploads, tmp_path, capsys):
    root = str(tmp_path / "customers")
    main(["load", "customers", root, history])
    main(["apply", "customers", root, uploads])
    main(["apply", "customers", root, uploads])
    assert capsys.readouterr().out.endswith("Applied uploads: none\n")
    assert_matches_sql(
        exported("show", "customers", root), small_dir, nightly.RFM_REFRESH_SQL
    )


def test_load_accepts_extra_column_and_reload_leaves_unused_folders(
    spark, exported, tmp_path, capsys
):
    root = str(tmp_path / "features")
    csv_path = tmp_path / "export.csv"
    # A synthetic export with one extra column.
    csv_path.write_text(
        f"visit,{HEADER}\nv-1,2024-03-04 12:00:00,view,1,home.lamps,acme,10,1\n"
    )
    for _ in range(2):
        main(["load", "features", root, str(csv_path), "--format=csv"])
    main(["unused", root])
    assert capsys.readouterr().out.split() == [
        str(min(Path(root, "features").iterdir()))
    ]
    assert_rows_equal(
        exported("show", "features", root).select(*Interaction._fields), [Interaction()]
    )


def test_follow_uploads(exported, awkward_dir, tmp_path):
    root = str(tmp_path / "hours")
    main(["follow", "live-hours", root, f"{awkward_dir}/interaction_uploads.parquet"])
    result = exported("show", "live-hours", root)
    assert_matches_sql(result, awkward_dir, streams.STREAM_HOURLY_FUNNEL_SQL)


def test_follow_csv_exports(spark, exported, awkward_dir, tmp_path):
    root = str(tmp_path / "features")
    input_dir = csv_exports(spark, awkward_dir)
    main(
        [
            "follow",
            "live-features",
            root,
            input_dir,
            "--format=csv",
            "--files-per-batch=5",
        ]
    )
    result = exported("show", "live-features", root)
    assert_matches_sql(result, awkward_dir, loading.CSV_TO_FEATURE_TABLE_SQL)


def test_train_and_score(exported, history, uploads, tmp_path, capsys):
    model_dir = str(tmp_path / "model")
    main(["train", model_dir, history, "--features=browsing"])
    assert "auc" in capsys.readouterr().out
    scores = exported(
        "score", model_dir, str(tmp_path / "scores"), history, uploads
    ).collect()
    assert {row.prediction for row in scores} == {0, 1}


def test_analyse_command_propagates_errors(spark, tmp_path):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        main(["analyse", str(tmp_path / "missing.csv"), str(tmp_path / "output")])


def test_gather_exports_from_different_tools(exported, tmp_path):
    # Synthetic exports with different column orders and timestamp formats.
    (tmp_path / "in").mkdir()
    shared_fields = "view,1,home.lamps,acme,10,1"
    (tmp_path / "in/a.csv").write_text(
        f"{HEADER}\n2024-03-04T13:00:00+01:00,{shared_fields}"
    )
    (tmp_path / "in/b.csv").write_text(
        f"visit,{HEADER}\nv,2024-03-04T12:00:00.000Z,{shared_fields}"
    )
    assert_rows_equal(
        exported("gather", str(tmp_path / "in"), str(tmp_path / "out")),
        [Interaction()] * 2,
    )


def test_first_retrain_installs_model(spark, history, tmp_path, capsys):
    main(["retrain", str(tmp_path), history, "--parallelism=4"])
    assert Path(capsys.readouterr().out.strip(), "inputs.json").exists()
