"""Streaming ingest: exactly-once appends that survive a restart."""

import datetime as dt

from martkit.session import fresh_location
from martkit.streaming import EncounterStreamIngest, daily_landing_volume
from tests.fixtures import encounter_line, fixture_encounter_lines, line_table


def _land(spark, landing, seq, df):
    out = f"{landing}-scratch/{seq}"
    df.coalesce(1).write.parquet(out)
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path
    fs = path(landing).getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path(landing))
    part = [s.getPath() for s in fs.listStatus(path(out)) if s.getPath().getName().endswith(".parquet")][0]
    target = path(f"{landing}/{seq:04d}.parquet")
    fs.rename(part, target)
    fs.setTimes(target, 1_000_000_000_000 + seq * 1000, -1)


def test_stream_appends_each_encounter_once_across_restart(spark):
    lines = fixture_encounter_lines()
    first = line_table(spark, lines, "landing/encounters/extract_20250301_a.csv", dt.datetime(2025, 3, 1))
    # A correction file re-sends encounter 2 with a new stay and adds encounter 6.
    changed = {"encounter_id": "2", "patient_nbr": "10", "time_in_hospital": "9", "diag_1": "250"}
    added = {"encounter_id": "6", "patient_nbr": "14", "time_in_hospital": "4", "diag_1": "428"}
    second = line_table(
        spark, [lines[0], encounter_line(changed), encounter_line(added), "broken,line"],
        "landing/encounters/correction_20250310_b.csv", dt.datetime(2025, 3, 10),
    )
    landing = fresh_location(spark, "test-landing")
    root, checkpoint = fresh_location(spark, "test-stream"), fresh_location(spark, "test-checkpoint")
    _land(spark, landing, 0, first.unionByName(first))  # the whole file landed twice
    EncounterStreamIngest(spark, landing, root, checkpoint, 1).start().awaitTermination()
    _land(spark, landing, 1, second)
    run = EncounterStreamIngest(spark, landing, root, checkpoint, 1)
    run.start().awaitTermination()
    run.start().awaitTermination()  # nothing new: a rerun changes nothing

    fact = {r.encounter_id: r.time_in_hospital for r in run.fact().collect()}
    assert fact == {1: 3, 2: 5, 3: 1, 4: 2, 5: 9, 6: 4}
    assert run.fact().count() == 6
    assert [(r.line_no, r.reason) for r in run.quarantine().collect()] == [(4, "field_count")]
    daily = {r.landing_day: (r.files, r.lines, r.good_lines, r.bad_lines, r.new_encounters)
             for r in daily_landing_volume(run).collect()}
    assert daily == {dt.date(2025, 3, 1): (1, 6, 5, 0, 5), dt.date(2025, 3, 10): (1, 4, 2, 1, 1)}


def test_file_delivered_again_changes_no_count(spark):
    delivered = line_table(
        spark, [*fixture_encounter_lines(), "broken,line"], "landing/encounters/extract_20250301_a.csv",
        dt.datetime(2025, 3, 1),
    )
    landing = fresh_location(spark, "test-landing")
    root, checkpoint = fresh_location(spark, "test-stream"), fresh_location(spark, "test-checkpoint")
    results = []
    for _ in range(2):
        delivered.write.mode("append").parquet(landing)
        run = EncounterStreamIngest(spark, landing, root, checkpoint)
        run.start().awaitTermination()
        results.append((daily_landing_volume(run).collect(), run.quarantine().count(), run.fact().count()))
    assert results[0] == results[1]
    assert results[0][1:] == (1, 5)
