"""Cases where a rule is easily bent: exact rounding, competing claims, stored logs, several schools."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from campusflow.functions.numbers import exact, mean_half_up
from campusflow.operators.grades import score_summary
from campusflow.operators.integrity import restrict_key_update
from campusflow.plans import payroll, routines
from campusflow.sources.schema import REQUEST_SCHEMAS
from campusflow.sources.tables import load_school
from campusflow.streaming.batchlog import stream_table
from tests.conftest import data_dir
from tests.seed import seed_school


def test_mean_of_partial_sums_is_rounded_once(spark):
    scores = spark.range(10_001).select(F.when(F.col("id") == 0, 30.0045).otherwise(80.005).alias("score"), (F.col("id") % 7).alias("k"))
    parts = scores.groupBy("k").agg(F.sum(exact(F.col("score"))).alias("total"), F.count("score").alias("n"))
    whole = scores.agg(mean_half_up(F.sum(exact(F.col("score"))), F.count("score"))).first()[0]
    assert parts.agg(mean_half_up(F.sum("total"), F.sum("n"))).first()[0] == whole


def test_only_accepted_changes_claim_a_key(spark):
    db = load_school(spark, data_dir("sf0.001"))
    course = spark.createDataFrame([("A", "a", 1), ("B", "b", 1)], db.course.schema)
    school = type(db)(**{**db.__dict__, "course": course})
    changes = spark.createDataFrame([(1, "A", "X"), (2, "A", "Y"), (3, "B", "Y")], "seq long, old_key string, new_key string")
    outcomes, table = restrict_key_update(school, "course", changes)
    assert {r["seq"]: r["status"] for r in outcomes.collect()} == {1: "UPDATED", 2: "DEFERRED", 3: "UPDATED"}
    assert {r["course_id"] for r in table.collect()} == {"X", "Y"}


def test_streams_read_tables_stored_as_folders(spark):
    location = tempfile.mkdtemp(prefix="campusflow-test-", dir="/tmp")
    log = spark.read.parquet(f"{data_dir('sf0.001')}/dorm_requests.parquet")
    log.repartition(3).write.parquet(f"{location}/dorm_requests.parquet")
    seen = []
    stream = stream_table(spark, location, "dorm_requests", REQUEST_SCHEMAS["dorm_requests"])
    query = stream.writeStream.foreachBatch(lambda batch, _: seen.append(batch.count())).trigger(availableNow=True)
    query.option("checkpointLocation", f"{location}/progress").start().awaitTermination()
    assert sum(seen) == log.count() > 0


def test_schools_keep_their_own_pay_runs(spark):
    small, large = (payroll.monthly_payroll_run(spark, data_dir(s)) for s in ("sf0.001", "sf0.01"))
    assert small.count() < large.count()


def test_every_portal_call_is_answered_once(spark):
    location = data_dir("sf0.001")
    calls = spark.read.parquet(f"{location}/inquiries.parquet").count()
    answers = routines.sql_routines(spark, location)
    assert answers.count() == answers.select("seq").distinct().count() == calls


def test_identity_can_be_required_for_all_scores(spark):
    calls = spark.createDataFrame(
        [(1, "S160001", "110101199801011111"), (2, "S160001", "another card")], "seq long, stu_id string, id_card string"
    )
    open_to_all = {r["seq"]: r["best_score"] for r in score_summary(seed_school(spark), calls).collect()}
    withheld = {r["seq"]: r["best_score"] for r in score_summary(seed_school(spark), calls, require_identity=True).collect()}
    assert open_to_all == {1: 90, 2: 90}
    assert withheld == {1: 90, 2: None}
