"""The stored name index against resolution that searches the tables themselves, over several deliveries.

All names, emails and companies below are made up for the tests.
"""
from revline.plans import name_index
from revline.plans.name_index import NameIndex

QUERIES = ["acme", "ACME Robotics ", "1", "12", "ann@acme.example", "ac_e rob", "%", "e", "robot", "robotics", "initech", "northern lights",
           "lights gmbh", "dee@globex.example", "no such name"]


def _layers(spark, companies):
    dim = spark.createDataFrame([(i, name) for i, name in enumerate(companies, 1)], "account_id long, name string")
    contacts = spark.createDataFrame([(500, 2, "Dee", "dee@globex.example"), (501, 77, "Ann", "ann@acme.example")],
                                     "contact_id long, account_id long, first_name string, email string")
    return {"dim_accounts": dim}, {"stg_contacts": contacts}


def test_a_stopped_update_leaves_the_former_index(spark, scratch, monkeypatch):
    index = NameIndex(spark, f"{scratch}/names")
    index.update(*_layers(spark, ["Acme Robotics"]), "1")

    def stop(*args):
        raise RuntimeError("stopped")
    monkeypatch.setattr(name_index, "replace_table", stop)
    try:
        index.update(*_layers(spark, ["Globex"]), "2")
    except RuntimeError:
        pass
    monkeypatch.undo()
    one = spark.createDataFrame([(1, "robotics")], "input_id long, query string")
    assert index.holds("1") and [r.account_name for r in index.resolve(one).collect()] == ["Acme Robotics"]
    index.update(*_layers(spark, ["Globex"]), "2")
    assert index.resolve(one).count() == 0
