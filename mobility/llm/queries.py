"""The text operators as jobs over a folder of tables: documents, labels, embeddings and benchmark.

Each takes (spark, tables_dir) and reads ``<tables_dir>/<table>.parquet``. Tokenizer files are
looked up in the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mobility.llm import alignment, decontamination, embedding_dedup, language_id, ngram_join, packing, personal_data, quality, secrets, token_files
from mobility.session import new_work_dir

SECTIONS = ("source", "lang")


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def quality_model(documents: DataFrame, labels: DataFrame) -> quality.TextModel:
    """Learns to tell documents of good quality that aren't toxic from all others with a label."""
    good = F.expr("quality = 1 and coalesce(toxic, 0) = 0")
    known = labels.where("quality is not null").select("doc_id", good.alias("good")).dropDuplicates(["doc_id"])
    return quality.train(documents.select("doc_id", "text").join(known, "doc_id"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's quality, from its text and from the other documents of its source and language."""
    documents = table(spark, tables_dir, "documents")
    return quality.rate_documents(documents, quality_model(documents, table(spark, tables_dir, "labels")), SECTIONS)


def embedding_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate vectors of the same label, with the group of each."""
    return embedding_dedup.link_vectors(table(spark, tables_dir, "embeddings"), 0.93)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's language, by a network that learns from two thirds of them; held_out marks the rest."""
    documents = table(spark, tables_dir, "documents")
    held_out = F.expr("crc32(cast(cast(doc_id as string) as binary)) % 3 = 1")
    network = language_id.train(documents.where(~held_out))
    found = language_id.predict(documents, network)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def listed(spans: str) -> Column:
    """Spans as ``kind:start:end``, with commas between."""
    return F.expr(f"array_join(transform({spans}, x -> concat_ws(':', x.kind, x.start, x.end)), ',')")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document: counts by format, a digest of those, and all places."""
    documents = table(spark, tables_dir, "documents")
    found = secrets.find_secrets(documents, secrets.common_words(documents))
    counts = {f"n_{k}": F.expr(f"cast(size(filter(spans, x -> x.kind = '{k}')) as long)") for k in secrets.KINDS}
    digest = F.sha2(listed("filter(spans, x -> x.kind != 'guess')"), 256)
    return found.select(
        "doc_id", *[counts[f"n_{k}"].alias(f"n_{k}") for k in ("assign", "access", "hex")],
        digest.alias("base_sha256"), listed("spans").alias("spans"), counts["n_guess"].alias("n_guess"),
        F.expr("array_max(spans.cost)").alias("hardest_guess"),
    )


def benchmark_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each document shares with the benchmark, and whether that contaminates it."""
    found = decontamination.find_matches(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    items = F.expr("array_join(array_sort(transform(items, x -> cast(x as string))), ',')")
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(items, 256).alias("items_sha256"),
        decontamination.is_contaminated().alias("contaminated"), "longest_match", "longest_item", "longest_at",
    )


def shingle_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 90% of their 3-word shingles."""
    return ngram_join.jaccard_components(table(spark, tables_dir, "documents"), 3, 90)


def packed_sequences(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """The place of each piece of a document in training sequences of 2,048 tokens, with a checksum of its ids."""
    pieces = packing.cut_documents(table(spark, tables_dir, "documents"), tokenizer or default_tokenizer())
    return packing.pack_best_fit(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def token_file_contents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, output_dir: str | None = None) -> DataFrame:
    """Writes the documents' token ids to files and reads them back: each document's place, number of ids and their checksum."""
    path = output_dir or new_work_dir(spark, "token-files")
    token_files.write_token_files(table(spark, tables_dir, "documents"), path, tokenizer or default_tokenizer())
    return token_files.read_token_files(spark, path, checksums=True)


def token_alignment(spark: SparkSession, tables_dir: str, byte_level: str | None = None, pieces: str | None = None) -> DataFrame:
    """How the tokens of a byte-level vocabulary and of a piece vocabulary relate in each document."""
    pieces = pieces or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return alignment.align_tokens(table(spark, tables_dir, "documents"), byte_level or default_tokenizer(), pieces)


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document: counts by fixed format, a digest of those, and all places."""
    found = personal_data.find_personal_data(table(spark, tables_dir, "documents"))
    counts = [F.expr(f"cast(size(filter(spans, x -> x.kind = '{k}')) as long)").alias(f"n_{k}") for k in personal_data.KINDS]
    base = ", ".join(f"'{k}'" for k in personal_data.BASE_KINDS)
    digest = F.sha2(listed(f"filter(spans, x -> x.kind in ({base}))"), 256)
    n = len(personal_data.BASE_KINDS)
    return found.select("doc_id", *counts[:n], digest.alias("base_sha256"), listed("spans").alias("spans"), *counts[n:])
