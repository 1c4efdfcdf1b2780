"""Plan shape: parsing stays in the JVM, scans are pruned, no single-partition windows."""

import os

from martkit.hospital import analyses, audits, warehouse
from martkit.hospital.layers import Layers
from martkit.hospital.marts import export_diabetes_stats
from martkit.hospital.model import risk_scores
from martkit.operators import shaping
from martkit.operators.quality import Check, count_relationship_failures, quality_report
from martkit.operators.shaping import anti_join_new
from martkit.plans.tables import TableStore
from martkit.session import fresh_location


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_parse_runs_without_python(spark, data_root):
    layers = Layers.from_folder(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(layers.raw_patient_records)
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "BatchEvalPython" not in _plan(layers.current_encounters)


def test_bridge_is_one_scan_without_shuffle_of_slots(spark, data_root):
    layers = Layers.from_folder(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(layers.bridge)
    assert plan.count("FileScan parquet") == 1
    assert "Generate" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    layers = Layers.from_folder(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(layers.raw_mappings)
    assert "ReadSchema: struct<source_file:string,line_no:bigint,line:string>" in plan


def test_current_encounters_window_is_partitioned(spark, data_root):
    layers = Layers.from_folder(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(analyses.patient_utilization(layers))
    assert "hashpartitioning(encounter_id" in plan
    assert "hashpartitioning(patient_id" in plan


def test_copies_go_before_lines_are_parsed(spark, data_root):
    plan = _plan(Layers.from_folder(spark, os.path.join(data_root, "sf0.001")).raw_patient_records)
    # Plans are printed from the result down to the scan.
    assert "Aggregate" in plan and plan.index("Generate") < plan.index("Aggregate")


def test_stored_encounters_are_never_broadcast(spark, tmp_path):
    path = str(tmp_path / "fact")
    spark.range(100).selectExpr("id AS encounter_id", "id AS patient_id", "'x' AS age", "1 AS time_in_hospital", "1 AS discharge_disposition_id").write.parquet(path)
    fact = spark.read.parquet(path)
    orphans = count_relationship_failures(fact, "patient_id", fact, "encounter_id")
    dim = spark.createDataFrame([("25000", "25000", "Diabetes")], "diagnosis_id string, diagnosis_key string, diagnosis_name string")
    dispositions = spark.createDataFrame([(1, "Home")], "discharge_disposition_id int, description string")
    bridge = fact.selectExpr("encounter_id", "'25000' AS diagnosis_id")
    export = export_diabetes_stats(dim, bridge, fact, dispositions)
    for df in (anti_join_new(fact, fact, "encounter_id"), orphans, export):
        assert "SortMergeJoin" in _plan(df)
    assert export.count() == 100 and orphans.first().failures == 0


def test_tasks_grow_with_the_table(spark, smallest, monkeypatch):
    """What a task parses or sorts is bounded, however many lines there are."""
    layers = Layers.from_folder(spark, smallest)
    tasks = 2 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(shaping, "ROWS_PER_TASK", 1 + layers.line_count // tasks)
    assert layers.raw_patient_records.rdd.getNumPartitions() == tasks
    assert layers.current_encounters.rdd.getNumPartitions() == tasks


def test_merge_gets_each_encounter_once(spark, smallest, monkeypatch):
    """The latest versions are picked where tasks are of bounded size, before the merge."""
    merged = []
    monkeypatch.setattr(TableStore, "merge_latest", lambda self, df, *args, **options: merged.append(df.count()))
    layers = Layers.from_folder(spark, smallest)
    monkeypatch.setattr(TableStore, "read", lambda self, *args: layers.fact)
    warehouse.upsert_fact(layers, TableStore(spark, fresh_location(spark, "test-merge")))
    assert merged == [layers.staged_records.select("encounter_id").distinct().count()]


def test_checks_of_large_tables_grow_with_them(spark, tmp_path, monkeypatch):
    """Ids are compared in tasks of bounded size, whatever the number of shuffle partitions."""
    spark.range(1000).selectExpr("id DIV 2 AS encounter_id", "id AS visit_id").write.parquet(str(tmp_path / "fact"))
    fact = spark.read.parquet(str(tmp_path / "fact"))
    tasks = 3 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(shaping, "ROWS_PER_TASK", 1 + 1000 // tasks)
    checks = [Check("fact", "encounter_id", "unique"), Check("fact", "visit_id", "relationships", "fact", "encounter_id")]
    for check, failures in zip(checks, (500, 500)):
        report = quality_report({"fact": fact}, [check], rows=1000)
        assert f", {tasks}), REPARTITION_BY_NUM" in _plan(report)
        assert report.first().failures == failures


def test_counts_of_files_are_compared_where_they_are(spark, smallest, monkeypatch):
    """A task counts the values of neighbouring lines only, and the counts are not sorted by file again."""
    monkeypatch.setattr(shaping, "ROWS_PER_TASK", 100)
    tasks = shaping.deal_out(spark.range(1000), ["id"], 1000, in_ranges=True).rdd.glom().collect()
    assert all(max(r.id for r in task) - min(r.id for r in task) == len(task) - 1 for task in tasks if task)
    plan = _plan(audits.extract_drift(Layers.from_folder(spark, smallest)))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_feature_vectors_are_made_once(spark, smallest):
    """Scores are read off stored vectors, and equal those of the saved model."""
    current = Layers.from_folder(spark, smallest).current_encounters
    path = fresh_location(spark, "test-model")
    trained = risk_scores(current, "2026-01-01 00:00:00", path)
    assert "gender" not in _plan(trained)
    loaded = {r.encounter_id: r.risk for r in risk_scores(current, "2026-01-01 00:00:00", path).collect()}
    rows = trained.collect()
    assert len(rows) == len(loaded) and all(abs(r.risk - loaded[r.encounter_id]) < 1e-12 for r in rows)
