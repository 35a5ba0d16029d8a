"""One function per corpus question: ``(spark, root) -> DataFrame`` over the tables under ``root``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burstscope.llm.arrays import lower_ascii
from burstscope.llm.infill import fill_in_middle, restore_texts
from burstscope.llm.languages import fit_language_filters
from burstscope.llm.leaks import find_leaks
from burstscope.llm.lines import with_kept_lines
from burstscope.llm.manifests import build_manifest, row_digest, verify
from burstscope.llm.near_copies import near_copies
from burstscope.llm.packing import pack_documents
from burstscope.llm.personal_data import KINDS, PATTERNS, find_personal_data
from burstscope.llm.quality import fit_quality
from burstscope.llm.repeats import remove_repeats
from burstscope.llm.rules import BASE_RULES, RULES, breaks, measures
from burstscope.llm.secrets import KINDS as SECRET_KINDS
from burstscope.llm.secrets import find_secrets
from burstscope.llm.toxicity import fit_toxicity
from burstscope.sources.tables import read_table


def held_out() -> Column:
    """Whether a document belongs to the quarter that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, root, "documents")
    filters = fit_language_filters(docs.where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), filters.column(F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def near_copy_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the smallest document id of its group of near copies."""
    found = near_copies(read_table(spark, root, "documents"), words=3, max_bits=2)
    return found.select(
        F.col("id").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Each document that holds a benchmark passage, with the passage and its number of edits."""
    return find_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """The piece of each document in each training window of 2,048 tokens, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, root, "documents"), tokenizer_path())
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def span_digest(spans: Column, kinds: tuple[str, ...]) -> Column:
    """Spans as ``kind:start:end``, comma-joined; ``kind`` of a span indexes ``kinds``."""
    names = F.array(*[F.lit(k) for k in kinds])
    each = F.transform(spans, lambda s: F.concat_ws(":", names[s["kind"]], s["start"].cast("string"), s["end"].cast("string")))
    return F.array_join(each, ",")


def span_report(found: DataFrame, kinds: tuple[str, ...], n_base: int) -> DataFrame:
    """Per document: a count per base kind (the first ``n_base``), a digest of base spans, and all spans."""
    base = F.filter("spans", lambda s: s["kind"] < n_base)
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{kinds[k]}") for k in range(n_base)]
    return found.select(
        F.col("id").alias("doc_id"), *counts,
        F.sha2(span_digest(base, kinds), 256).alias("base_sha256"), span_digest(F.col("spans"), kinds).alias("spans"),
    )


def personal_data_spans(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document: identifiers by kind, and terms that disclose them."""
    return span_report(find_personal_data(read_table(spark, root, "documents")), KINDS, len(PATTERNS))


def quality_rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Measures of every document and whether the quality rules keep it."""
    counted = read_table(spark, root, "documents").select("doc_id", measures(F.col("text")).alias("m"))
    failed = breaks(F.col("m"), BASE_RULES)
    return counted.select(
        "doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
        failed.alias("base_failed"), (~failed & ~breaks(F.col("m"), RULES)).alias("kept"),
    )


def repeated_text_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without byte strings of 200 that also start elsewhere."""
    left = remove_repeats(read_table(spark, root, "documents"), length=200)
    removed = F.col("n_bytes") - F.length("kept")
    return left.select(F.col("id").alias("doc_id"), "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity of every document, learned from the documents that are not held out."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    seen = docs.where(~held_out())
    model = fit_toxicity(seen, read_table(spark, root, "labels").where(~held_out()))
    return model.score(docs).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The quality of every document from its content and its metadata, learned without the held-out ones."""
    docs = read_table(spark, root, "documents")
    model = fit_quality(docs.where(~held_out()), read_table(spark, root, "labels").where(~held_out()))
    found = model.column(F.col("text"), F.col("source"), F.col("lang"))
    scored = docs.select("doc_id", held_out().alias("held_out"), found.alias("found"))
    return scored.select("doc_id", "held_out", "found.*", (F.col("found.score") >= 0.5).alias("kept"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: known forms by kind, and announced strings that do not compress."""
    return span_report(find_secrets(read_table(spark, root, "documents")), SECRET_KINDS, 3)


def manifest_proofs(spark: SparkSession, root: str) -> DataFrame:
    """Each document's place in the hash trees of the corpus, and whether what was presented for it is the original.

    For the fifth of the documents whose id hashes to a multiple of 5, the presented text has its
    capitals A-Z lower-cased, so the report also shows that tampering is noticed.
    """
    docs = read_table(spark, root, "documents")
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    tampered = row_digest(*[lower_ascii(F.col(c)) if c == "text" else F.col(c) for c in columns])
    changed = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    manifest = build_manifest(docs, columns, presented=F.when(changed, tampered).otherwise(row_digest(*map(F.col, columns))))
    return verify(manifest).select(
        F.col("id").alias("doc_id"), "leaf", "subroot", F.lit(manifest.root).alias("root"),
        F.col("proof").alias("proof_sha256"), "folded_root", "verified",
    )


def fill_in_middle_examples(spark: SparkSession, root: str) -> DataFrame:
    """Every document as a fill-in-the-middle example, with digests of the example and of the text rebuilt from it."""
    examples = restore_texts(fill_in_middle(read_table(spark, root, "documents")))
    return examples.select(
        F.col("id").alias("doc_id"), F.col("lines").alias("n"), "form", "prefix_chars", "middle_chars",
        F.sha2("output", 256).alias("output_sha256"), F.sha2("text", 256).alias("restored_sha256"),
    )


def repeated_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without long lines that at least five documents hold."""
    left = with_kept_lines(read_table(spark, root, "documents"), min_chars=40, min_docs=5)
    return left.select(
        F.col("id").alias("doc_id"), (F.regexp_count("text", F.lit("\n")) + 1).cast("long").alias("n_lines"),
        "n_dropped", F.sha2("kept", 256).alias("kept_sha256"),
    )
