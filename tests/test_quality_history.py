"""The history of the data tests: extended by new days only, safe to repeat, and equal to a full report."""

import pytest
from pyspark.sql import functions as F

from martkit.hospital import jobs
from martkit.hospital import quality_history as history
from martkit.hospital.layers import Layers
from martkit.plans.tables import TableStore
from martkit.session import fresh_location


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def day_by_day(layers):
    """The layers over the lines landed up to each landing day, in order."""
    day = F.to_date("landed_at")
    for last in sorted(r[0] for r in layers.encounter_lines.select(day).distinct().collect()):
        yield Layers(layers.encounter_lines.where(day <= F.lit(last)), layers.lookup_lines, layers.code_lines)


def test_days_one_by_one_equal_all_at_once_and_the_full_report(spark, smallest):
    layers = Layers.from_folder(spark, smallest)
    whole, stepwise = (TableStore(spark, fresh_location(spark, "test-quality")) for _ in range(2))
    history.extend_quality_history(layers, whole)
    expected = rows(history.read_quality_history(whole))
    steps = list(day_by_day(layers))
    for landed in (steps[0], steps[3], steps[3], layers):
        history.extend_quality_history(landed, stepwise)
    assert rows(history.read_quality_history(stepwise)) == expected
    history.extend_quality_history(layers, stepwise)
    assert len(stepwise.loads("marts", history.HISTORY)) == 3

    last_day = max(r[0] for r in expected)
    report = {tuple(r)[:3]: r.failures for r in jobs.run_quality_checks(spark, smallest).collect()}
    assert {r[1:4]: r[4] for r in expected if r[0] == last_day} == report


def test_a_stopped_run_is_repeated(spark, smallest, monkeypatch):
    layers = Layers.from_folder(spark, smallest)
    store = TableStore(spark, fresh_location(spark, "test-quality-stop"))
    append = TableStore.append_load

    def stops_before_ids(self, df, namespace, table, load):
        if table == history.LINES_PER_ENCOUNTER:
            raise KeyboardInterrupt("stopped: made up for the test")
        append(self, df, namespace, table, load)

    monkeypatch.setattr(TableStore, "append_load", stops_before_ids)
    with pytest.raises(KeyboardInterrupt):
        history.extend_quality_history(layers, store)
    monkeypatch.undo()
    history.extend_quality_history(layers, store)
    days = layers.encounter_lines.select(F.to_date("landed_at")).distinct().count()
    assert history.read_quality_history(store).count() == 22 * days
