"""Tests for the records that the export jobs quarantine and store. The corrupt lines are synthetic."""

from collections import Counter

from loadledger.plans import exports
from loadledger.sources.csv_reports import read_report
from tests.awkward_fleet import make_edge_case_tables
from tests.fleets import get_file_mtimes


def test_rejected_lines_are_quarantined_unchanged_and_counted(spark, awkward_dir, out):
    verdicts = {
        row.line_id: row.verdict
        for row in exports.validate_json_exports(spark, awkward_dir, out).collect()
    }
    classified_lines = [
        (*line, verdicts[line[0]]) for line in make_edge_case_tables()["export_lines"]
    ]
    assert set(verdicts.values()) == {
        "ok",
        "empty",
        "malformed",
        "unknown_kind",
        "missing_field",
    }
    quarantined = spark.read.parquet(f"{out}/quarantine").orderBy("line_id").collect()
    assert list(map(tuple, quarantined)) == [
        line for line in classified_lines if line[-1] != "ok"
    ]
    counts = read_report(
        spark,
        f"{out}/verdict_counts",
        "export_kind string, verdict string, lines bigint",
    ).collect()
    assert {row[:2]: row.lines for row in counts} == Counter(
        (line[1], line[3]) for line in classified_lines
    )


def test_table_with_malformed_description_is_treated_as_on_demand(
    spark, awkward_dir, out
):
    exports.advice_from_json_exports(spark, awkward_dir, output_dir=out)
    summary_df = exports.advice_from_json_exports(spark, awkward_dir, output_dir=out)
    assert dict(summary_df.select("index_name", "current_mode").collect()) == {
        "café": "Provisioned",
        "cut": "Ondemand",
    }
    assert (
        read_report(spark, f"{out}/recommendation_summary", summary_df.schema).count()
        == 4
    )
    rejected_df = exports.validate_json_exports(spark, awkward_dir).filter(
        "verdict <> 'ok'"
    )
    assert spark.read.parquet(f"{out}/quarantine").count() == rejected_df.count()


def test_points_are_partitioned_by_utc_date(spark, awkward_dir, out):
    exports.load_metric_exports(spark, awkward_dir, out)
    assert {file.split("/")[0] for file in get_file_mtimes(f"{out}/points")} == {
        "day=2024-03-06"
    }


def test_type_mismatch_discards_only_the_invalid_field(spark, make_fleet):
    table_json = '{"BillingModeSummary": 7, "GlobalSecondaryIndexes": [{"IndexName": "g"}], "TableName": "t"}'
    response_json = (
        '{"Dimensions": [{"Value": "t"}], "MetricDataResults": [{"Label": "m", '
        '"Timestamps": [1000, 2000, {}, 1e30, "1970-01-01T00:01Z"], "Values": ["x", 2, 3, 4, 5]}]}'
    )
    data_dir = make_fleet(
        export_lines=[
            (1, "table_catalog", table_json),
            (2, "metric_responses", response_json),
        ]
    )
    resources_df = exports.load_table_exports(spark, data_dir).select(
        "index_name", "throughput_mode"
    )
    assert dict(resources_df.collect()) == {"t": "Provisioned", "t:g": "Provisioned"}
    points_df = exports.load_metric_exports(spark, data_dir).selectExpr(
        "unix_seconds(ts)", "unit"
    )
    assert dict(points_df.collect()) == {2: 2, 60: 5}


def test_json_validation_rejects_non_finite_literals_and_accepts_line_breaks(
    spark, make_fleet
):
    texts = [
        '{"TableName": "a", "n": NaN}',
        '{"TableName": "b", "n": [-Infinity]}',
        '{"TableName":\r\n"NaN"}\n',
    ]
    data_dir = make_fleet(
        export_lines=[
            (line_id, "table_catalog", text) for line_id, text in enumerate(texts)
        ]
    )
    verdicts = (
        exports.validate_json_exports(spark, data_dir).orderBy("line_id").collect()
    )
    assert [row.verdict for row in verdicts] == ["malformed", "malformed", "ok"]
    assert exports.load_table_exports(spark, data_dir).select(
        "index_name"
    ).collect() == [("NaN",)]


def test_raw_import_assigns_line_ids_by_filename_and_line_order(spark, tmp_path, out):
    catalog_dir = tmp_path / "raw" / "table_catalog"
    catalog_dir.mkdir(parents=True)
    on_demand_json = (
        '{"TableName": "t", "BillingModeSummary": {"BillingMode": "PAY_PER_REQUEST"}}'
    )
    (catalog_dir / "2.jsonl").write_text(f'{on_demand_json}\n{{"TableName": "t"\n')
    (catalog_dir / "1.jsonl").write_text('{"TableName": "t"}\n\n')
    lines = (
        exports.import_raw_exports(spark, str(catalog_dir.parent), out)
        .orderBy("line_id")
        .collect()
    )
    assert [line.json_text for line in lines] == [
        '{"TableName": "t"}',
        "",
        on_demand_json,
        '{"TableName": "t"',
    ]
    assert tuple(exports.load_table_exports(spark, out).first()) == (
        "t",
        "t",
        "table/t",
        "Ondemand",
        3,
    )
