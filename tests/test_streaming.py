"""Test the streaming jobs with restarts, late and duplicate uploads, and replayed batches."""

import shutil

import pytest

from tests.odd_tables import read_rows, write_rows
from tests.support import assert_same_rows, run_sql
from wellsift.functions.sql import create_local_df
from wellsift.jobs import live, live_sql
from wellsift.sources.stages import Stage
from wellsift.streaming import upserts
from wellsift.streaming.screening import FEATURE_SELECTION_STAGE
from wellsift.streaming.uploads import deduplicate_within_batches
from wellsift.streaming.upserts import UpsertTable

LATEST_RECORDS_SQL = """
SELECT id, upload_id, received_at, status_group FROM (FROM survey_uploads UNION ALL BY NAME FROM scoring_points)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY received_at DESC NULLS LAST, upload_id DESC) = 1"""


def run_with_restart(spark, job, source_dir: str, work_dir):
    """Run the job on the newest uploads, then add the older uploads with many duplicates and restart it."""
    data_dir = work_dir / "data"
    output_dir = work_dir / "output"
    shutil.copytree(
        source_dir, data_dir, ignore=shutil.ignore_patterns(f"{live.UPLOADS_TABLE}*")
    )
    rows, schema = read_rows(source_dir, live.UPLOADS_TABLE)
    rows.sort(key=lambda row: row["received_at"], reverse=True)
    for part, batch in enumerate([rows[: len(rows) // 2], rows[len(rows) // 3 :]]):
        write_rows(data_dir, live.UPLOADS_TABLE, batch, schema, part)
        result = job(spark, str(data_dir), str(output_dir))
    return result.toArrow()


@pytest.mark.parametrize(
    "job, statement",
    [
        pytest.param(live.stream_clean_encode, live_sql.ENCODED_UPLOADS, id="encoding"),
        pytest.param(
            live.stream_daily_class_counts,
            live_sql.DAILY_CLASS_COUNTS,
            id="class counts",
        ),
        pytest.param(
            live.stream_cramers_v, live_sql.LATEST_SCREENING_DECISIONS, id="screen"
        ),
    ],
)
def test_uploads_are_processed_exactly_once_across_restart(
    spark, odd_dir, tmp_path, job, statement
):
    assert_same_rows(
        run_with_restart(spark, job, odd_dir, tmp_path), run_sql(odd_dir, statement)
    )


def test_predictions_use_latest_record_without_retraining(spark, odd_dir, tmp_path):
    predictions = run_with_restart(spark, live.stream_score_upsert, odd_dir, tmp_path)
    latest_records = run_sql(odd_dir, LATEST_RECORDS_SQL)
    assert_same_rows(
        predictions.drop_columns("predicted_status"),
        latest_records.drop_columns("status_group"),
    )
    assert Stage(spark, str(tmp_path / "output"), "upload_scorer").superseded() == []


def test_predictions_beat_majority_class_baseline_on_later_inspections(
    spark, medium_dir
):
    inspected = (
        run_sql(medium_dir, LATEST_RECORDS_SQL)
        .to_pandas()
        .dropna(subset="status_group")
    )
    scored = inspected.merge(
        live.stream_score_upsert(spark, medium_dir).toPandas(), on="id"
    )
    assert (scored.status_group == scored.predicted_status).mean() > (
        scored.status_group == "functional"
    ).mean() + 0.05


def test_upserts_keep_latest_version_across_replays_and_compaction(
    spark, stage, monkeypatch
):
    monkeypatch.setattr(upserts, "MAX_EDITIONS", 2)
    table = UpsertTable(stage, ("id",), ("version",))
    updates = [(1, 5, "newer"), (3, 1, "added")]
    for batch in (
        [(1, None, "first"), (2, None, "first")],
        updates,
        updates,
        [(1, 4, "late")],
    ):
        table.upsert(create_local_df(spark, batch, "id int, version int, text string"))
    assert sorted(map(tuple, table.read().collect())) == [
        (1, 5, "newer"),
        (2, None, "first"),
        (3, 1, "added"),
    ]
    assert len(stage.superseded()) == 2


def test_compaction_does_not_rewrite_large_base(spark, stage, monkeypatch):
    monkeypatch.setattr(upserts, "MAX_EDITIONS", 3)
    table = UpsertTable(stage, ("id",), ("version",))
    for version, n_rows in enumerate([1000, 2, 2, 2, 2, 2]):
        table.upsert(spark.range(n_rows).selectExpr("id", f"{version} AS version"))
    assert dict(table.read().groupBy("version").count().collect()) == {0: 998, 5: 2}
    assert stage.superseded() and not any(
        path.endswith("01") for path in stage.superseded()
    )


def test_feature_selection_is_idempotent_on_batch_replay(spark, small_dir, tmp_path):
    live.stream_cramers_v(spark, small_dir, str(tmp_path))
    # Simulate a failure after the batch was written but before it was committed to the checkpoint.
    for commit in (
        tmp_path / "checkpoints" / FEATURE_SELECTION_STAGE / "commits"
    ).iterdir():
        commit.unlink()
    replayed = live.stream_cramers_v(spark, small_dir, str(tmp_path))
    assert_same_rows(
        replayed.toArrow(), run_sql(small_dir, live_sql.LATEST_SCREENING_DECISIONS)
    )


def test_keys_are_deduplicated_before_shuffle(spark):
    df = spark.range(9000, numPartitions=3).selectExpr(
        "id % 2 AS key", "nullif(id, 8999) AS version"
    )
    versions = [
        row.version
        for row in deduplicate_within_batches(df, "key", ["version"]).collect()
    ]
    assert sorted(versions) == [2998, 2999, 5998, 5999, 8997, 8998]
