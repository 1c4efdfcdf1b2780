"""The anonymous release keeps small groups of patients hidden and loses no record of a large one."""

from collections import defaultdict

from martkit.hospital.release import DESCRIBING, HIDDEN_IN_TURN, anonymous_release

SCHEMA = "patient_id long, diagnosis_name string, diagnosis_key string, age string, time_in_hospital int, discharge_disposition string"


def released_by_hand(records, smallest):
    left, out = [dict(zip([c.split()[0] for c in SCHEMA.split(", ")], r)) for r in records if r[0] is not None], []
    for hidden in range(4):
        if hidden:
            left = [r | {HIDDEN_IN_TURN[hidden - 1]: None} for r in left]
        patients = defaultdict(set)
        for r in left:
            patients[tuple(r[c] for c in DESCRIBING)].add(r["patient_id"])
        large = {key for key, ids in patients.items() if len(ids) >= smallest}
        out += [(*(r[c] for c in DESCRIBING), hidden) for r in left if tuple(r[c] for c in DESCRIBING) in large]
        left = [r for r in left if tuple(r[c] for c in DESCRIBING) not in large]
    return out


def test_release_equals_a_plain_version(spark):
    # Made up for the test: groups of many sizes, repeated records, and nulls in every column that may hold one.
    records = [
        (None if i % 29 == 0 else i % 37, "diabetes", f"250{i % 3}", None if i % 7 == 0 else f"[{i % 5}0-", i % 4 or None, "home" if i % 11 else None)
        for i in range(400)
    ] + [(1, "rare", "25099", "[0-10)", 1, "home")] * 20
    result = anonymous_release(spark.createDataFrame(records, SCHEMA), smallest_group=5)
    rows = [(*(r[c] for c in DESCRIBING), r.columns_hidden) for r in result.collect()]
    assert sorted(rows, key=repr) == sorted(released_by_hand(records, 5), key=repr)
    assert len({r[-1] for r in rows}) > 1
    assert "25099" not in {r[0] for r in rows}


def test_nothing_to_release(spark):
    assert anonymous_release(spark.createDataFrame([], SCHEMA)).count() == 0
