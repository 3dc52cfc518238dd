"""One odd value must not stop a report or hide its neighbours.

Documents and ids below are made up for the tests.
"""

from datetime import date, datetime

from fleetlens.operators import records, snapshots, tasks
from fleetlens.sources.tables import SCHEMAS
from tests.test_tenant_reports import docs_df, ms, task, tenants_df

DAY = datetime(2024, 4, 20, 9)
URLS = [(1, "https://one.example.org", "t1", None, True, 1)]


def record(i, errors, when=None):
    return {"_id": f"r{i}", "type": "data_record", "reported_date": when or ms(DAY), "errors": errors}


def test_timestamp_in_nanoseconds_leaves_other_rows(spark):
    late = {**task(2, "Ready", DAY), "authoredOn": ms(DAY) * 10**6}
    docs = docs_df(spark, [("t1", task(1, "Ready", DAY)), ("t1", late),
                           ("t1", record(1, [{"code": "a"}])), ("t1", record(2, [{"code": "a"}], ms(DAY) * 10**6))])
    assert [r["day"] for r in records.invalid_docs(docs, tenants_df(spark)).collect()] == [date(2024, 4, 20)]
    assert len(tasks.tasks_by_state(docs, tenants_df(spark)).collect()) >= 1


def test_plain_text_beside_coded_errors(spark):
    docs = docs_df(spark, [("t1", record(1, [{"code": "a"}, "plain", {"code": "b"}]))])
    got = {r["code"]: r["count"] for r in records.invalid_doc_errors(docs, tenants_df(spark)).collect()}
    assert got == {"a": 1, "b": 1, None: 0}


def test_number_beside_a_data_source(spark):
    doc = '[5, {"refresh_interval": 3600, "date_last_refresh": "2024-04-20T08:30:00"}]'
    log = spark.createDataFrame([(1, 1, "datasource", DAY, doc)], SCHEMAS["snapshots"])
    got = snapshots.datasource_refresh(log, spark.createDataFrame(URLS, SCHEMAS["urls"])).first()
    assert (got["total_datasources"], got["successful_refresh"]) == (2, 1)


def test_text_beside_a_database(spark):
    doc = '{"couchdb": {"core": {"update_sequence": 120}, "version": "2.3"}}'
    log = spark.createDataFrame([(1, 1, "monitoring", DAY, doc)], SCHEMAS["snapshots"])
    position = spark.createDataFrame([("t1", date(2024, 4, 20), 100, "core")], "partner_name string, created date, seq long, source string")
    got = snapshots.replicator_backlog(position, spark.createDataFrame(URLS, SCHEMAS["urls"]), log).collect()
    assert [r["backlog"] for r in got] == [20]
