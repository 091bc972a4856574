"""SQL table-function routines answer exactly as the DataFrame operators."""

from __future__ import annotations

import json

from campusflow.plans import payroll, reports, routines

from tests.conftest import data_dir


def _answers(df, routine):
    return {r["seq"]: json.loads(r["answer"]) for r in df.filter(df.routine == routine).collect()}


def _num(v):
    return None if v is None else float(v)


def test_routines_match_operators(spark):
    loc = data_dir("sf0.01")
    df = routines.sql_routines(spark, loc)
    got = _answers(df, "score_summary")
    want = {r["seq"]: r for r in reports.score_summary(spark, loc).collect()}
    assert got.keys() == want.keys()
    for k, w in want.items():
        g = got[k]
        assert (g.get("verified"), g.get("total_courses"), g.get("best_score"), g.get("worst_score"), g.get("total_credits")) == (
            w["verified"], w["total_courses"], w["best_score"], w["worst_score"], w["total_credits"]
        )
        assert _num(g.get("average_score")) == _num(w["average_score"])
    got = _answers(df, "class_score")
    want = {r["seq"]: r for r in reports.class_score(spark, loc).collect()}
    assert {k: (g.get("matches"), g.get("score"), g.get("verified")) for k, g in got.items()} == {
        k: (w["matches"], w["score"], w["verified"]) for k, w in want.items()
    }
    got = _answers(df, "payroll")
    want = {r["seq"]: r for r in payroll.payroll(spark, loc).collect()}
    assert {k: (g.get("hours"), _num(g.get("net")), _num(g.get("tax")), g.get("record_count")) for k, g in got.items()} == {
        k: (w["hours"], _num(w["net"]), _num(w["tax"]), w["record_count"]) for k, w in want.items()
    }
    got = _answers(df, "exam_stats")
    want = {r["seq"]: r for r in reports.class_exam_stats(spark, loc).collect()}
    assert {k: (_num(g.get("average_score")), g.get("n_90_up"), g.get("n_70_90"), g.get("n_60_70"), g.get("n_below_60")) for k, g in got.items()} == {
        k: (_num(w["average_score"]), w["n_90_up"], w["n_70_90"], w["n_60_70"], w["n_below_60"]) for k, w in want.items()
    }


def test_single_call_by_name(spark):
    loc = data_dir("sf0.01")
    routines.sql_routines(spark, loc)
    one = spark.sql("SELECT * FROM score_summary('no such student', NULL)").collect()
    assert len(one) == 1 and one[0]["verified"] is False and one[0]["total_courses"] == 0
    assert one[0]["best_score"] is None and one[0]["total_credits"] is None
    rooms = spark.sql("SELECT * FROM available_rooms('no such student')").collect()
    assert rooms == []
