"""Stop-and-resume behaviour of the incremental ingest and the streams."""

import os

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadflow.operators.changes import apply_lead_changes, lead_base
from leadflow.plans import ingest
from leadflow.plans.cleaned import run_cleaning
from leadflow.sources.export import read_lead_changes, read_leads
from leadflow.sources.store import PartLog, TableStore
from leadflow.streaming import intake, lead_state
from leadflow.streaming.sources import change_feed_stream, export_stream


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_ingest_stop_resume_equals_dedupe(spark, sf0001, scratch):
    log = PartLog(spark, os.path.join(scratch, "ingest"))
    first = ingest.run_ingest(spark, sf0001, log=log, max_batches=12)
    assert first.count() > 0
    again = ingest.run_ingest(spark, sf0001, log=log, max_batches=1)
    final = ingest.run_ingest(spark, sf0001, log=log)
    rerun = ingest.run_ingest(spark, sf0001, log=log)
    assert again.count() > first.count()
    batches = read_leads(spark, sf0001).select(F.unix_micros("exported_at")).distinct().collect()
    assert [key for key, _ in log.parts()] == sorted(r[0] for r in batches)  # one commit for each batch
    one_shot = ingest.run_ingest(spark, sf0001, log=PartLog(spark, os.path.join(scratch, "one")))
    assert _same(final, one_shot) and _same(rerun, final)
    from leadflow.operators.cleaning import dedupe_leads

    expected = dedupe_leads(read_leads(spark, sf0001), keep=tuple(ingest.INGEST_COLUMNS))
    assert _same(final.select(*ingest.INGEST_COLUMNS), expected)


def _split_by(df, column, parts, folder, prefix):
    """Write ``df`` as ``parts`` files in ``column`` order (arrival simulation)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(column)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"{prefix}-{i:03d}"))
    return [os.path.join(folder, f"{prefix}-{i:03d}") for i in range(1, parts + 1)]


def _feed_folder(spark, parts_dirs, folder, upto, name):
    """Expose the first ``upto`` part files in ``folder`` as ``name-NNN.parquet``."""
    import glob
    import shutil

    os.makedirs(folder, exist_ok=True)
    for i, d in enumerate(parts_dirs[:upto], start=1):
        target = os.path.join(folder, f"{name}-{i:03d}.parquet")
        if not os.path.exists(target):
            shutil.copyfile(glob.glob(os.path.join(d, "*.parquet"))[0], target)


def test_lead_state_stream_with_restarts_equals_batch(spark, sf0001, scratch):
    run = run_cleaning(spark, sf0001)
    base = run.store.stage(lead_base(run.clean(keep_row_no=True)), "lead_base_test")
    feed = read_lead_changes(spark, sf0001)
    parts = _split_by(feed, "received_at", 6, os.path.join(scratch, "split"), "changes")
    source = os.path.join(scratch, "feed")
    out = lead_state.LeadStateStream.at(spark, os.path.join(scratch, "state"))
    _feed_folder(spark, parts, source, 2, "lead_changes")
    lead_state.run_lead_state_stream(spark, change_feed_stream(spark, source, files_per_trigger=1), out)
    # Stopped after two files; new files arrive, and the stream resumes from its checkpoint.
    _feed_folder(spark, parts, source, 6, "lead_changes")
    lead_state.run_lead_state_stream(spark, change_feed_stream(spark, source, files_per_trigger=2), out)
    assert len(out.summaries.parts()) >= 4
    got = lead_state.current_state(base, out)
    want = apply_lead_changes(base, feed)
    assert _same(got, want)
    counts = lead_state.stage_counts(got)
    assert _same(counts, want.groupBy("lead_status").agg(F.count(F.lit(1)).alias("leads")))


def test_intake_stream_with_late_batches_equals_batch(spark, sf0001, scratch):
    raw = read_leads(spark, sf0001)
    parts = _split_by(raw, "row_no", 5, os.path.join(scratch, "split"), "export")
    source = os.path.join(scratch, "export")
    out = intake.IntakeStream.at(spark, os.path.join(scratch, "intake"))
    _feed_folder(spark, parts, source, 3, "crm_leads")
    intake.run_intake_stream(spark, export_stream(spark, source, files_per_trigger=1), out)
    _feed_folder(spark, parts, source, 5, "crm_leads")
    intake.run_intake_stream(spark, export_stream(spark, source, files_per_trigger=1), out)
    got = intake.daily_intake(out)
    from leadflow.operators.cleaning import dedupe_leads

    want = intake.day_partials(dedupe_leads(raw))
    # Premium sums differ only in float addition order between batch cuts.
    rounded = F.round("premium", 4).alias("premium")
    assert _same(got.select("lead_day", "leads", rounded, "won"), want.select("lead_day", "leads", rounded, "won"))


def test_intake_stream_keeps_first_copy_across_batches(spark, scratch):
    from tests import factory

    hot = {"lead_id": "LD000000000002", "city": None, "age": None}  # null key columns compare equal
    first = [{"row_no": 1, "lead_id": "LD000000000001"}, {"row_no": 2, "lead_id": "LD000000000001", "lead_date": "2024-01-16"}]
    first += [{"row_no": 10 + i, **hot} for i in range(500)]
    second = [
        {"row_no": 900, "lead_id": "LD000000000001", "lead_date": "2024-01-17"},
        {"row_no": 901, **hot, "lead_date": "2024-02-01"},
        {"row_no": 902, "lead_id": "LD000000000003", "lead_date": "TBD"},
        {"row_no": 903, "lead_id": "LD000000000004", "lead_date": "2023-05-01", "lead_status": "Closed Won"},
    ]
    parts = []
    for i, rows in enumerate([first, second], start=1):
        folder = os.path.join(scratch, "split", f"export-{i:03d}")
        factory.leads(spark, rows).repartition(3).coalesce(1).write.parquet(folder)
        parts.append(folder)
    source = os.path.join(scratch, "export")
    out = intake.IntakeStream.at(spark, os.path.join(scratch, "intake"))
    for upto in (1, 2):
        _feed_folder(spark, parts, source, upto, "crm_leads")
        intake.run_intake_stream(spark, export_stream(spark, source), out)
    got = {str(r["lead_day"]): (r["leads"], r["premium"], r["won"]) for r in intake.daily_intake(out).collect()}
    assert got == {"2024-01-15": (2, 20000.0, 0), "2023-05-01": (1, 10000.0, 1)}
    kept = sorted(r["row_no"] for r in out.kept.read(intake.KEPT_SCHEMA).collect())
    assert kept == [1, 10, 902, 903]


def _as_directories(spark, source, target, tables, lead_limit=None):
    """Copies of tables as directories of three files, as Spark writes them."""
    for table in tables:
        rows = spark.read.parquet(f"{source}/{table}.parquet")
        if lead_limit and table == "crm_leads":
            rows = rows.where(F.col("row_no") <= lead_limit)
        rows.repartition(3).write.mode("append").parquet(f"{target}/{table}.parquet")


def test_streams_read_tables_stored_as_directories(spark, sf0001, scratch):
    _as_directories(spark, sf0001, scratch, ["crm_leads", "lead_changes"])
    assert _same(intake.stream_intake_by_day(spark, scratch), intake.stream_intake_by_day(spark, sf0001))
    run = run_cleaning(spark, scratch)
    want = apply_lead_changes(lead_base(run.clean(keep_row_no=True)), read_lead_changes(spark, scratch))
    assert _same(lead_state.stream_lead_state(spark, scratch), want.select(*lead_state.STATE_COLUMNS))


def test_changes_that_come_before_their_lead_count_once_it_arrives(spark, sf0001, scratch):
    _as_directories(spark, sf0001, scratch, ["crm_leads", "lead_changes"], lead_limit=500)
    lead_state.stream_lead_state(spark, scratch)
    before = lead_state.stream_funnel_counts(spark, scratch).agg(F.sum("leads")).first()[0]
    later = spark.read.parquet(f"{sf0001}/crm_leads.parquet").where("row_no > 500")
    later.write.mode("append").parquet(f"{scratch}/crm_leads.parquet")
    run = run_cleaning(spark, scratch)
    want = apply_lead_changes(lead_base(run.clean(keep_row_no=True)), read_lead_changes(spark, scratch))
    assert _same(lead_state.stream_lead_state(spark, scratch), want.select(*lead_state.STATE_COLUMNS))
    counts = lead_state.stream_funnel_counts(spark, scratch)
    assert _same(counts, lead_state.stage_counts(want))
    assert counts.agg(F.sum("leads")).first()[0] > before


def test_tables_are_up_to_date_after_every_micro_batch(spark, sf0001, scratch):
    run = run_cleaning(spark, sf0001)
    base = run.store.stage(lead_base(run.clean(keep_row_no=True)), "lead_base_test")
    feed = read_lead_changes(spark, sf0001)
    source = os.path.join(scratch, "feed")
    os.mkdir(source)
    for i in range(2):
        feed.where(F.col("change_id") % 2 == i).coalesce(1).write.parquet(f"{source}/lead_changes_{i}.parquet")
    out, store = lead_state.LeadStateStream.at(spark, os.path.join(scratch, "state")), TableStore(spark, os.path.join(scratch, "tables"))

    def stop_after_one():
        lead_state.publish_state(base, out, store)
        raise RuntimeError("the job is stopped")

    def check(changes):
        want = apply_lead_changes(base, changes).select(*lead_state.STATE_COLUMNS)
        assert _same(store.read("streamed_lead_state"), want)
        assert _same(store.read("streamed_stage_counts"), lead_state.stage_counts(want))

    stream = change_feed_stream(spark, source, files_per_trigger=1)
    with pytest.raises(StreamingQueryException):
        lead_state.run_lead_state_stream(spark, stream, out, stop_after_one)
    check(spark.read.parquet(f"{source}/lead_changes_0.parquet"))
    # The stopped micro-batch runs again, then the other one.
    lead_state.run_lead_state_stream(spark, stream, out, lambda: lead_state.publish_state(base, out, store))
    check(feed)
