"""A warehouse without some files equals one that never had them, and one that gets them back is whole again."""

from pyspark.sql import functions as F

from martkit.hospital import withdrawal
from martkit.hospital.layers import Layers
from martkit.hospital.schema import STAGED_NAMES
from martkit.plans.tables import TableStore
from martkit.session import fresh_location

TABLES = [("raw", "raw_patient_records"), ("raw", "encounter_quarantine"), ("marts", "bridge_patient_visits_diagnosis"), ("marts", "fact_current")]


def content(store):
    """The rows of each stored table, load times aside."""
    tables = [store.read(*table).drop("load_ts") for table in TABLES]
    return [sorted((tuple(r) for r in df.select(*sorted(df.columns)).collect()), key=repr) for df in tables]


def stamps(store):
    return {r[0]: (r[1:-1], r[-1]) for r in store.read("marts", "fact_current").select(*STAGED_NAMES, "load_ts").collect()}


def kept(spark, layers, name):
    store = TableStore(spark, fresh_location(spark, name))
    withdrawal.keep_warehouse(layers, store)
    return store


def test_withdrawn_files_leave_no_trace(spark, smallest):
    layers = Layers.from_folder(spark, smallest)
    files = withdrawal.latest_files(layers.encounter_lines)
    assert [f.rsplit("/", 1)[-1].split("_")[0] for f in files] == ["extract", "correction"]
    store = kept(spark, layers, "test-withdraw")
    whole, before = content(store), stamps(store)

    actions = {r.encounter_id: r.action for r in withdrawal.withdraw_files(store, files).collect()}
    others = Layers(layers.encounter_lines.where(~F.col("source_file").isin(files)), layers.lookup_lines, layers.code_lines)
    expected = content(kept(spark, others, "test-without"))
    assert content(store) == expected
    after = stamps(store)
    assert before.keys() - after.keys() == {i for i, action in actions.items() if action == "removed"}
    assert all(stamp == before[i][1] for i, (values, stamp) in after.items() if values == before[i][0])

    assert withdrawal.withdraw_files(store, files).count() == 0
    assert content(store) == expected and stamps(store) == after
    withdrawal.keep_warehouse(layers, store)
    assert content(store) == whole


def test_all_files_can_go(spark, smallest):
    layers = Layers.from_folder(spark, smallest)
    files = [r[0] for r in layers.encounter_lines.select("source_file").distinct().collect()]
    store = kept(spark, layers, "test-withdraw-all")
    assert {r.action for r in withdrawal.withdraw_files(store, files).collect()} == {"removed"}
    assert content(store) == [[], [], [], []]
