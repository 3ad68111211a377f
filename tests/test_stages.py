"""Test persisted stages and the ingestion jobs that write them."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from tests.support import assert_same_rows, run_sql
from wellsift.jobs import ingestion
from wellsift.operators.encoders import CategoryEncoder
from wellsift.roles import ColumnRoles
from wellsift.sources.csv_files import FILE_NAMES, CsvTables
from wellsift.sources.stages import IncompleteStageError, Stage


def test_rerun_supersedes_previous_version_without_deleting_it(spark, stage):
    first_version = stage.publish({"rows": spark.range(3)})
    stage.publish({"rows": spark.range(5)})
    assert stage.current().table("rows").count() == 5
    assert (
        stage.superseded() == [first_version.folder.path]
        and first_version.table("rows").count() == 3
    )


def test_failed_publish_is_not_visible_to_readers(spark, stage):
    failing_tables = {
        "fine": spark.range(3),
        "rows": spark.range(3).selectExpr("int(raise_error('stop')) AS id"),
    }
    with pytest.raises((PySparkException, Py4JJavaError)):
        stage.publish(failing_tables)
    with pytest.raises(IncompleteStageError):
        stage.current()
    stage.publish({"rows": spark.range(2)})
    assert stage.current().table("rows").count() == 2


def test_fitted_state_is_loaded_without_refitting(spark, stage):
    df = spark.range(90).selectExpr(
        "id", "string(id % 40) AS x", "int(id % 3) AS class"
    )
    encoder = CategoryEncoder.fit(
        df, ColumnRoles(categorical=("x",)), ["woe", "ordinal"]
    )
    stage.fitted_once(lambda: encoder)
    assert_same_rows(
        stage.fitted_once(pytest.fail).apply(df).toArrow(), encoder.apply(df).toArrow()
    )


def test_ingestion_stores_every_line_exactly_once(spark, odd_dir, tmp_path):
    report = ingestion.ingest_csv_deliveries(spark, odd_dir, str(tmp_path)).toPandas()
    stored = Stage(spark, str(tmp_path), "ingested").current()
    lines = (
        run_sql(odd_dir, "FROM survey_csv_lines").to_pandas().set_index("line_id").line
    )
    assert set(report.verdict) == {"ok", "repeat", "bad_id", "bad_value", "field_count"}
    assert (
        stored.table("train").count() + stored.table("scoring").count()
        == (report.verdict == "ok").sum()
    )
    quarantined = {
        row.line_id: row.line for row in stored.table("quarantine").collect()
    }
    assert quarantined == lines[report.line_id[report.verdict != "ok"]].to_dict()


def test_csv_round_trip_preserves_rows(spark, small_dir, tmp_path):
    blanks_as_null = "SELECT if(COLUMNS(*)::VARCHAR IN ('', 'nan'), NULL, COLUMNS(*)) FROM waterpoints"
    run_sql(
        small_dir,
        f"COPY ({blanks_as_null}) TO '{tmp_path / FILE_NAMES['waterpoints']}'; SELECT 1",
    )
    assert_same_rows(
        CsvTables(spark, str(tmp_path)).read("waterpoints").toArrow(),
        run_sql(small_dir, blanks_as_null),
    )
