"""People erased from every stored version of the warehouse. Names, emails and phone numbers are made up for the test."""

import glob

import pytest

from revline.operators.quarantine import rejected_rows
from revline.plans import erasure
from revline.plans.refresh import WarehouseStore
from revline.plans.warehouse import Warehouse
from revline.sources import RAW_SCHEMAS, RAW_TABLES, read_source

PEOPLE = {
    "contacts": ["contact_id", [(1, " Ann@x.org"), (2, "ben@x.org"), (3, None)]],
    "leads": ["lead_id", [(1, "ann@X.org\t"), (2, "ann@x.org"), (3, "cat"), (4, " "), (5, None), (6, "dan@x.org")]],
    "product_users": ["product_user_id", [(1, "ann@x.org"), (1, "ben@x.org"), (2, "CAT")]],
}


def _raw(spark, name):
    schema = RAW_SCHEMAS[name]
    key, rows = PEOPLE.get(name, [None, []])
    values = {"first_name": "Secret", "last_name": "Secret", "phone": "555", "account_id": 1}
    return spark.createDataFrame([tuple(({key: i, "email": email} | {k: v for k, v in values.items()}).get(f) for f in schema.fieldNames())
                                  for i, email in rows], schema)


@pytest.fixture
def store(spark, scratch):
    raw = {name: _raw(spark, name) for name in RAW_TABLES}
    built, store = Warehouse(spark, raw), WarehouseStore(spark, scratch)
    store.write("raw", raw.items())
    store.write("staging", built.staged_tables().items())
    store.write("marts", built.marts().items())
    store.write("quarantine", [(name, rejected_rows(name, raw[name])) for name in PEOPLE])
    return store


def _assert_erased(spark, store):
    leads = {r.lead_id: (r.first_name, r.last_name, r.email) for r in store.read("raw", "leads").collect()}
    assert leads == {i: (None,) * 3 if i < 4 else ("Secret", "Secret", email) for i, email in PEOPLE["leads"][1]}
    for layer, name in (("staging", "stg_leads"), ("marts", "fct_funnel")):
        assert {r.lead_id for r in store.read(layer, name).where("first_name is null and last_name is null").collect()} == {1, 2, 3}
    versions = [v for layer in ("raw", "staging", "quarantine", "marts") for v in glob.glob(f"{store.root}/{layer}/*/version-*")]
    held = {(r.email or "").strip().lower() for v in versions if "email" in (df := spark.read.parquet(v)).columns for r in df.collect()}
    assert held == {"", "ben@x.org", "dan@x.org"}


COUNTS = {("contacts", 3, 1, 1), ("leads", 6, 3, 2), ("product_users", 3, 2, 2)}


def test_people_go_from_all_tables_and_versions(spark, store):
    emails = spark.createDataFrame([("ANN@x.org ",), ("ann@x.org",), ("cat",), (" ",), (None,)], "email string")
    for _ in range(2):
        assert {tuple(r) for r in erasure.erase_people(store, emails, "first").collect()} == COUNTS
        _assert_erased(spark, store)
    none = erasure.erase_people(store, emails.where("false"), "second")
    assert {tuple(r)[2:] for r in none.collect()} == {(0, 0)}


def test_a_stopped_erasure_goes_on(spark, store, monkeypatch):
    emails = spark.createDataFrame([("ann@x.org",), ("cat",)], "email string")
    published = []

    def stop_at_the_third(spark, version):
        if len(published) == 2:
            raise RuntimeError("stopped")
        published.append(version)
        publish(spark, version)

    publish = erasure.publish_version
    monkeypatch.setattr(erasure, "publish_version", stop_at_the_third)
    with pytest.raises(RuntimeError):
        erasure.erase_people(store, emails, "first")
    monkeypatch.undo()
    assert {tuple(r) for r in erasure.erase_people(store, emails, "first").collect()} == COUNTS
    _assert_erased(spark, store)


def test_versions_of_earlier_runs_are_listed_not_removed(spark, store):
    later = WarehouseStore(spark, store.root)
    erasure.erase_people(later, spark.createDataFrame([("cat",)], "email string"), "first")
    assert len(later.superseded("raw", "leads")) == 1 and later.superseded("raw", "accounts") == []


@pytest.mark.parametrize("note,parts", [('a ""quoted"" note, with a comma', True), ("a note\nover two lines", False)])
def test_csv_files_are_split_unless_lines_break_inside_quotes(spark, scratch, note, parts):
    with open(f"{scratch}/notes.csv", "w") as out:
        out.write("id,note\n" + "".join(f'{i},"{note}"\n' for i in range(20000)))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100000")
    try:
        read = read_source(spark, f"{scratch}/notes.csv", fmt="csv")
        assert (read.rdd.getNumPartitions() > 1) == parts
        assert {r.note for r in read.select("note").distinct().collect()} == {note.replace('""', '"')} and read.count() == 20000
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
