"""Stored analyses: equal to a full recount after each landing day, with a true log of what changed."""

import pytest
from pyspark.sql import functions as F

from martkit.hospital import analyses, dashboards
from martkit.hospital.layers import Layers
from martkit.plans.tables import TableStore
from martkit.session import fresh_location


@pytest.fixture(scope="module")
def landings(spark, smallest):
    """The layers as they stood after the first, a later and the last landing day, with no other days in between."""
    layers = Layers.from_folder(spark, smallest)
    day = F.to_date("landed_at")
    days = sorted(r[0] for r in layers.encounter_lines.select(day).distinct().collect())
    kept = [days[0], days[-2], days[-1]]
    return [
        (last, Layers(layers.encounter_lines.where(day.isin(kept[: i + 1])), layers.lookup_lines, layers.code_lines))
        for i, last in enumerate(kept)
    ]


def by_key(df, key):
    return {tuple(r[c] for c in key): tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()}


def test_each_day_equals_a_recount(spark, landings):
    store = TableStore(spark, fresh_location(spark, "test-analyses"))
    previous = {name: {} for name in dashboards.ANALYSES}
    for day, layers in landings:
        log = dashboards.refresh_analyses(layers, store)
        logged = {r.analysis: tuple(r)[2:] for r in log.where(F.col("landing_day") == F.lit(day)).collect()}
        for name, analysis in dashboards.ANALYSES.items():
            expected = by_key(getattr(analyses, name)(layers), analysis.key)
            assert by_key(store.read("marts", name), analysis.key) == expected
            old, previous[name] = previous[name], expected
            changed = sum(old[k] != expected[k] for k in old.keys() & expected.keys())
            assert logged[name] == (len(expected.keys() - old.keys()), len(old.keys() - expected.keys()), changed, len(expected))

    again = dashboards.refresh_analyses(landings[-1][1], store)
    assert again.count() == 5 * len(landings)


def test_days_are_counted_in_one_pass(spark, landings):
    """Days that are taken in together are logged as if each had been taken in alone, and counted as one load."""
    at_once, one_by_one = (TableStore(spark, fresh_location(spark, f"test-analyses-{kind}")) for kind in ("once", "days"))
    together = dashboards.refresh_analyses(landings[-1][1], at_once)
    for _, layers in landings:
        alone = dashboards.refresh_analyses(layers, one_by_one)
    assert sorted(together.collect()) == sorted(alone.collect())
    assert at_once.loads("marts", dashboards.CHANGES) == {landings[-1][0].isoformat()}


def test_a_stopped_day_is_taken_in_again(spark, landings, monkeypatch):
    store = TableStore(spark, fresh_location(spark, "test-analyses-stop"))
    layers = landings[0][1]
    append = TableStore.append_load

    def stops_at_log(self, df, namespace, table, load):
        if table == dashboards.LOG:
            raise KeyboardInterrupt("stopped: made up for the test")
        append(self, df, namespace, table, load)

    monkeypatch.setattr(TableStore, "append_load", stops_at_log)
    with pytest.raises(KeyboardInterrupt):
        dashboards.refresh_analyses(layers, store)
    monkeypatch.undo()
    for row in dashboards.refresh_analyses(layers, store).collect():
        assert row.rows_added == row.rows_total > 0
    assert by_key(store.read("marts", "admission_mix"), ["admission_source_id", "admission_type_id"]) == by_key(
        analyses.admission_mix(layers), ["admission_source_id", "admission_type_id"]
    )
