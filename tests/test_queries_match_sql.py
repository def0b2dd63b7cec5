"""Every query with reference SQL returns the same rows as DuckDB does."""

import pytest

from slotwise import queries, query_sql
from tests.compare import diff, duck_connection, duck_rows

NAMES = sorted(
    name
    for name in (k[: -len("_SQL")].lower() for k in dir(query_sql) if k.endswith("_SQL"))
    if hasattr(queries, name)
)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_query_matches_sql(spark, data_root, folder, name):
    source = f"{data_root}/{folder}"
    con = duck_connection(source)
    result = getattr(queries, name)(spark, source)
    problem = diff(result, con, getattr(query_sql, name.upper() + "_SQL"))
    assert problem is None, problem


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_schedule_documents_match_sql(spark, data_root, folder):
    import json

    source = f"{data_root}/{folder}"
    con = duck_connection(source)
    _, want = duck_rows(con, query_sql.SCHEDULE_JSON_MEETINGS_SQL)
    got = []
    for row in queries.schedule_json(spark, source).collect():
        doc = json.loads(row.document)
        assert row.meeting_count == len(doc["meetings"])
        for position, m in enumerate(doc["meetings"], start=1):
            c = m["connectionDetails"]
            r = m["metadata"]["restrictions"]
            got.append(
                (
                    row.site_id, position, m["name"], m.get("nextOccurrence"), c["platform"],
                    c["mustContactForConnectionInfo"], c.get("meetingId"), c.get("password"),
                    c.get("joinUrl"), m.get("contactInfo"), m.get("feedbackEmail"), m["notes"],
                    r["openMeeting"], r["gender"],
                )
            )
            assert m["participantCount"] == "" and m["durationMinutes"] == 60
            assert m["metadata"]["hostLocation"] == "" and m["metadata"]["language"] == "en"
    assert sorted(got, key=repr) == sorted(want, key=repr)
