"""Each corpus operator over the whole tables of a data folder."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import (
    byte_bpe,
    chat_perspectives,
    decontamination,
    near_duplicates,
    packing,
    personal_data,
    quality_model,
    quality_rules,
    secret_ledger,
    sharding,
    warc,
)
from leadflow.sources.store import PartLog, TableStore


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _stage(df: DataFrame, data_dir: str, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back, for several later passes."""
    return TableStore.for_input(df.sparkSession, data_dir, area="llm").stage(df, name)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words, words inside benchmark passages, items found, verdict."""
    found = decontamination.find_contamination(
        _table(spark, data_dir, "documents").select("doc_id", "text"), _table(spark, data_dir, "benchmark")
    )
    return found.select(
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        F.size("contamination.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "contamination.items"), 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"),
        "contamination.spans",
    )


def token_round_trip(spark: SparkSession, data_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Per document: token count, digest of the token ids, digest of the decoded bytes."""
    ranks = byte_bpe.rank_file(spark, ranks_path)
    encoded = byte_bpe.encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    decoded = byte_bpe.decode_ids(encoded.drop("text"), ranks)
    return decoded.select(
        "doc_id",
        byte_bpe.n_tokens().alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its measures, whether a base rule fails, and the final verdict."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    measured = _stage(quality_rules.measure_text(documents).drop("text"), data_dir, "quality_measures")
    labelled = quality_rules.with_labels(measured, _table(spark, data_dir, "labels"))
    checked = quality_rules.apply_rules(measured, quality_rules.select_cutoffs(labelled, F.col("quality") == 1))
    return checked.select("doc_id", *quality_rules.MEASURES, "base_failed", "kept")


def conversation_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation once per participant, one row per message of a rendition."""
    return chat_perspectives.rotate_perspectives(_table(spark, data_dir, "conversations"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 40) -> DataFrame:
    """Per document: its shard on a ring with equal row counts, and its place in the shard."""
    text = F.coalesce(F.col("text"), F.lit(""))
    documents = _table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    return sharding.assign_shards(documents, ["doc_id"], shards).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def _count_kind(found: str, kind: str) -> Column:
    return F.size(F.filter(found, lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: secrets of each kind and their places, from an up-to-date scan ledger."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    ledger = PartLog(spark, TableStore.shared(spark, "secret_ledger").location("scanned"))
    found = secret_ledger.scan_versions(documents, ledger)
    kinds = [rule.kind for rule in secret_ledger.RULES]
    order = F.array(*map(F.lit, kinds))
    places = F.array_sort(
        F.transform(
            "findings",
            lambda f: F.struct(f["start"], F.array_position(order, f["kind"]), f["kind"].alias("kind"), f["end"].alias("end")),
        )
    )
    spans = F.array_join(F.transform(places, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")
    return found.select(
        "doc_id",
        *[_count_kind("findings", kind) for kind in kinds],
        spans.alias("spans"),
    ).withColumn("base_sha256", F.sha2("spans", 256))


def document_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: learned quality score; a fifth of the labels is held out of the learning."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model.fit_quality(documents, _table(spark, data_dir, "labels").filter(~held_out))
    scored = quality_model.score_quality(documents, model).drop("text")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: strictly confirmed personal data by kind, and all selected spans."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(documents, personal_data.fit_spans(documents)).drop("text")

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select(
        "doc_id",
        *[_count_kind("personal_data.strict", kind) for kind in personal_data.KINDS],
        F.sha2(listed("personal_data.strict"), 256).alias("base_sha256"),
        listed("personal_data.spans").alias("spans"),
    )


def web_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages written as web archives, made seekable and read back: one row per page."""
    folder = f"{TableStore.for_input(spark, data_dir, area='llm').location('web_archives')}/{uuid.uuid4().hex}"
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    pages = warc.with_first_copies(
        _table(spark, data_dir, "pages"), lambda shared: _stage(shared, data_dir, "shared_payloads")
    )
    whole = _stage(warc.write_archives(pages, folder, date), data_dir, "whole_archives")
    # One archive to a task, as each is read from its start to its end.
    whole = whole.repartition(max(1, whole.count()))
    seekable = _stage(warc.normalise_archives(whole, folder), data_dir, "seekable_archives")
    records = warc.read_archives(seekable.repartition(max(1, seekable.count())), payloads=False)
    return records.select(
        warc.page_key("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        warc.page_key("refers_to").alias("refers_to"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: size of its shingle set, its group of near copies, and whether it is the one kept."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.group_near_duplicates(documents, lambda df, name: _stage(df, data_dir, name))


def document_packs(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Per piece of a document: its place in the document and in a packed sequence, and a checksum of its token ids."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    encoded = packing.encode_documents(documents, packing.tokenizer_file(spark, tokenizer_path)).drop("text")
    pieces = packing.cut_pieces(encoded).select(
        "doc_id",
        "start",
        "length",
        F.crc32(packing.piece_ids()).alias("ids_crc32"),
        F.floor(F.octet_length("token_ids") / 4).cast("long").alias("doc_tokens"),
    )
    return packing.pack_pieces(_stage(pieces, data_dir, "document_pieces"), ["doc_id", "start"])
