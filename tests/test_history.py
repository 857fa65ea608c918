"""Dimension history, surrogate keys and load policies."""

from __future__ import annotations

import datetime as dt


from roadmart.operators.history import scd2_initial, scd2_merge, scd3_merge
from roadmart.operators.keys import assign_keys, keys_for_new_members
from roadmart.operators.loads import append_new_keys, seed_if_empty
from roadmart.plans import dimensions as dims
from roadmart.sources.store import SnapshotStore

REQ = "requestid string, projectcode string, segmentid string, projectstatus string, statuscategory string"


def test_scd2_change_null_and_replay(spark):
    first = spark.createDataFrame([("P1_1", "P1", "1", "Study created", "Request_In_Review"),
                                   ("P2_1", "P2", "1", None, "Other"),
                                   ("P3_1", "P3", "1", "Signs Installed", "Approved_and_Installed")], REQ)
    stored = scd2_initial(first, "2024-01-01", ["requestid"], "requestdimid")
    delta = spark.createDataFrame([("P1_1", "P1", "1", "Signs Installed", "Approved_and_Installed"),
                                   ("P2_1", "P2", "1", None, "Other"),
                                   ("P4_1", "P4", "1", "Study created", "Request_In_Review")], REQ)
    merged = scd2_merge(stored, delta, "requestid", ["projectstatus", "statuscategory"], dt.date(2024, 2, 1),
                        "requestdimid")
    rows = {(r.requestid, r.effective_start_date): r for r in merged.collect()}
    old = rows[("P1_1", dt.date(2024, 1, 1))]
    new = rows[("P1_1", dt.date(2024, 2, 1))]
    assert old.effective_end_date == dt.date(2024, 2, 1) and not old.current_flag
    assert new.effective_end_date == dt.date(9999, 12, 31) and new.current_flag
    assert len([k for k in rows if k[0] == "P2_1"]) == 1
    assert rows[("P3_1", dt.date(2024, 1, 1))].current_flag
    assert rows[("P4_1", dt.date(2024, 2, 1))].current_flag
    assert merged.where("current_flag").groupBy("requestid").count().where("count > 1").count() == 0
    ids = [r.requestdimid for r in merged.collect()]
    assert len(set(ids)) == len(ids)
    assert min(new.requestdimid, rows[("P4_1", dt.date(2024, 2, 1))].requestdimid) > max(
        r.requestdimid for r in stored.collect())
    replay = scd2_merge(merged, delta, "requestid", ["projectstatus", "statuscategory"], dt.date(2024, 2, 1),
                        "requestdimid")
    assert replay.exceptAll(merged).count() == 0 and merged.exceptAll(replay).count() == 0


def test_scd3_cases(spark):
    schema = ("street_dim_id long, streetid string, streetname string, borough string, zipcode string, "
              "traffic_direction_previous string, traffic_direction_current string")
    stored = spark.createDataFrame([(1, "S1", "S1", "B", "1", "A", "B"), (2, "S2", "S2", "B", "1", "A", "B"),
                                    (3, "S3", "S3", "B", "1", "A", "B"), (4, "S4", "S4", "B", "1", None, None)],
                                   schema)
    inc_schema = ("streetid string, streetname string, borough string, zipcode string, "
                  "traffic_direction_previous string, traffic_direction_current string")
    incoming = spark.createDataFrame([("S1", "S1", "B", "1", "", "C"), ("S2", "S2", "B", "1", "", "B"),
                                      ("S4", "S4", "B", "1", None, None), ("S5", "S5", "B", "1", "", "D")], inc_schema)
    out = {r.streetname: r for r in scd3_merge(stored, incoming, dims.STREET_KEY, "traffic_direction_current",
                                               "traffic_direction_previous", "street_dim_id").collect()}
    assert (out["S1"].traffic_direction_previous, out["S1"].traffic_direction_current) == ("B", "C")
    assert (out["S2"].traffic_direction_previous, out["S2"].traffic_direction_current) == ("A", "B")
    assert (out["S3"].traffic_direction_previous, out["S3"].traffic_direction_current) == ("A", "B")
    assert out["S4"].street_dim_id == 4 and len(out) == 5
    assert [out[s].street_dim_id for s in ("S1", "S2", "S3")] == [1, 2, 3] and out["S5"].street_dim_id == 5


def test_keys_dense_unique_and_stable(spark):
    members = spark.createDataFrame([(f"m{i}", i % 3 if i % 5 else None) for i in range(200)], "a string, b int")
    k1 = assign_keys(members, ["a", "b"], "k", 10, buckets=7)
    k2 = assign_keys(members.repartition(5), ["a", "b"], "k", 10, buckets=7)
    assert sorted(r.k for r in k1.collect()) == list(range(11, 211))
    assert k1.exceptAll(k2).count() == 0
    more = spark.createDataFrame([("m1", 1), ("new", 0)], "a string, b int")
    keyed = {(r.a, r.b): r.k for r in keys_for_new_members(k1, more, ["a", "b"], "k").collect()}
    assert keyed[("new", 0)] == 211 and keyed[("m1", 1)] == {(r.a, r.b): r.k for r in k1.collect()}[("m1", 1)]


def test_seed_and_append(spark, scratch_dir):
    store = SnapshotStore(spark, scratch_dir)
    small = spark.createDataFrame([("A",)], "v string")
    big = spark.createDataFrame([("A",), ("B",)], "v string")
    for df in (small, big):
        tx = store.transaction()
        seed_if_empty(tx, "seeded", df)
        tx.commit()
    assert [r.v for r in store.read("seeded").collect()] == ["A"]
    for run, df in ((1, small), (2, big), (3, big)):
        tx = store.transaction()
        append_new_keys(tx, "appended", df, ["v"], extra={"load_run": run})
        tx.commit()
    assert sorted(tuple(r) for r in store.read("appended").collect()) == [("A", 1), ("B", 2)]


def test_direction_history_and_street_members(spark):
    schema = "line_no long, street string, borough string, zip_code string, traffic_direction_desc string, request_date timestamp_ntz"
    d = dt.datetime
    rows = [(1, "X", "B", "1", "A", d(2020, 1, 1)), (2, "X", "B", "1", "B", d(2020, 2, 1)),
            (3, "X", "B", "1", "C", d(2020, 3, 1)),
            (4, "Y", "B", "1", "A", d(2020, 1, 1)), (5, "Y", "B", "1", "B", d(2020, 2, 1)),
            (6, "Y", "B", "1", "A", d(2020, 3, 1)), (7, "Z", "B", None, "A", d(2020, 1, 1))]
    reqs = spark.createDataFrame(rows, schema)
    hist = {r.street: (r.traffic_direction_previous, r.traffic_direction_current)
            for r in dims.street_direction_history(reqs).collect()}
    assert hist == {"X": ("A", "C"), "Y": ("", "A")}
    crashes = spark.createDataFrame([("X", "B", "1"), ("W", None, None), ("W", "", ""), ("V", "B", "2")],
                                    "street string, borough string, zip_code string")
    members = {(r.streetname, r.borough, r.zipcode): r for r in dims.dim_street(dims.street_direction_history(reqs),
                                                                                crashes).collect()}
    assert len(members) == 4
    assert members[("X", "B", "1")].traffic_direction_current == "C"
    assert members[("W", "", "")].streetid == "STREETID_W__"
    assert members[("V", "B", "2")].traffic_direction_previous == ""


def test_key_audit_finds_planted_problems(spark):
    from roadmart.operators import quality
    parent = spark.createDataFrame([(1, "a"), (2, "b"), (2, "c"), (None, "d")], "k long, name string")
    child = spark.createDataFrame([("a",), ("a",), ("x",), ("x",), (None,)], "name string")
    problems = quality.combine_problems(spark, [
        quality.key_problems("parent", parent, ["k"]),
        quality.orphan_references("child", child, ["name"], parent, ["name"])])
    got = {(r.table_name, r.problem): r.offending_rows for r in problems.collect()}
    assert got == {("parent", "null_key"): 1, ("parent", "duplicate_key"): 2, ("child", "orphan_reference"): 2}


def test_orphans_of_several_columns_in_one_pass(spark):
    from roadmart.operators import quality
    dim = spark.createDataFrame([("a",), ("b",)], "name string")
    other = spark.createDataFrame([("x",)], "code string")
    fact = spark.createDataFrame([("a", "x"), ("z", "x"), ("z", "y"), (None, None)], "n string, c string")
    got = {r.column_name: r.offending_rows for r in quality.orphan_references_many(
        "fact", fact, [("n", dim, "name"), ("c", other, "code")]).collect()}
    assert got == {"n": 2, "c": 1}
