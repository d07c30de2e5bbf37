"""The operators applied to a folder of input tables.

Every function takes (spark, tables_dir), reads ``<tables_dir>/<table>.parquet``
whole and returns one row per document or vector.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termsmith.llm.filter_audit import audit_orders, judge_documents
from termsmith.llm.language_id import identify_languages, learn_languages
from termsmith.llm.license_scan import find_licenses
from termsmith.llm.line_quality import line_quality
from termsmith.llm.merge_dropout import encode_with_dropout
from termsmith.llm.minhash_copies import minhash_copies
from termsmith.llm.packing import pack
from termsmith.llm.private_data import find_private_data, labelled_by_patterns, learn_spans, with_masked
from termsmith.llm.quality_classifier import learn_quality, score_quality
from termsmith.llm.shingle_join import near_copies
from termsmith.llm.shingles import small
from termsmith.llm.target_resampling import draw_like
from termsmith.llm.token_files import new_folder, read_token_files, write_token_files
from termsmith.llm.vector_search import largest_products
from termsmith.session import stored

#: Texts that share four fifths of their five-word shingles are near copies to the stages.
STAGE_PERCENT, STAGE_SHINGLE_WORDS = 80, 5
#: Rows that the stages send to Python at a time.
BATCH_ROWS = 1000


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(doc_id: str, folds: int) -> Column:
    """The part of a fixed split that a document belongs to, from 0 to folds - 1."""
    return F.crc32(F.col(doc_id).cast("string")) % folds


def numbered(docs: DataFrame) -> DataFrame:
    """(row_id, document): every row with a number of its own.

    That is doc_id, unless some are null or repeat.  Only then are rows
    numbered, which takes a copy of them, as numbers must not change when a
    lost task runs again.
    """
    key = F.col("doc_id").cast("long")
    document = F.struct("*").alias("document")
    rows, ids = docs.agg(F.count("*"), F.count_distinct(key)).first()
    if rows == ids:
        return docs.select(key.alias("row_id"), document)
    return stored(docs.select(F.monotonically_increasing_id().alias("row_id"), document), "numbered-texts")


def copy_groups(rows: DataFrame) -> DataFrame:
    """Of every numbered row its row_id and cluster, the least row_id among its near copies."""
    found = near_copies(rows.select(F.col("row_id").alias("doc_id"), "document.text"), STAGE_PERCENT, STAGE_SHINGLE_WORDS)
    return found.select(F.col("doc_id").alias("row_id"), F.col("component_id").alias("cluster"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language, having learned from three of four parts."""
    documents = table(spark, tables_dir, "documents")
    trees = learn_languages(documents.where(fold("doc_id", 4) != 2))
    return identify_languages(documents.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "text"), trees)


def document_line_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure every document and reject those that are repetitive or mostly boilerplate."""
    return line_quality(table(spark, tables_dir, "documents")).drop("text")


def document_token_ids(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids to files, read them back, and give each one's place and checksum.

    tokenizer: a definition file, word_bpe_49k.json in the folder TOKENIZER_DIR by default.
    """
    documents = table(spark, tables_dir, "documents")
    definition = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()
    read = read_token_files(write_token_files(documents, definition, new_folder(documents)))
    return read.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 embeddings of largest inner product for each one whose id 20 divides."""
    rows = table(spark, tables_dir, "embeddings").where("embedding is not null")
    finite = "not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    vectors = rows.where(finite).select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 64)).alias("vector"))
    return largest_products(vectors, vectors.where("vec_id % 20 = 0"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences for a model that reads bytes."""
    return pack(sized(table(spark, tables_dir, "documents")))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report every licence notice in the documents."""
    return find_licenses(table(spark, tables_dir, "documents"))


def varied_segmentations(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Encode every document with merge-dropout.

    model: a SentencePiece file, piece_bpe_32k.model in the folder TOKENIZER_DIR by default.
    """
    path = Path(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_with_dropout(table(spark, tables_dir, "documents"), path.read_bytes())


def document_private_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the personal data in every document."""
    documents = table(spark, tables_dir, "documents")
    return find_private_data(documents, learn_spans(labelled_by_patterns(documents))).drop("masked")


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the group of near copies that every document belongs to."""
    return near_copies(table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document's quality, having learned from good ones in two of three parts."""
    documents = table(spark, tables_dir, "documents").select("doc_id", "text")
    good = table(spark, tables_dir, "labels").where("quality = 1").where(fold("doc_id", 3) != 1)
    network = learn_quality(documents.where(fold("doc_id", 3) != 1), good)
    return score_quality(documents.withColumn("held_out", fold("doc_id", 3) == 1), network)


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a quarter of the documents, likelier those that resemble the benchmark texts."""
    return draw_like(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark")).drop("n_words")


def documents_by_minhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies, by four-word shingles."""
    return minhash_copies(table(spark, tables_dir, "documents"), shingle_words=4)


def filter_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count what five filters remove of each language, for every order of the filters."""
    return audit_orders(judge_documents(table(spark, tables_dir, "documents")), table(spark, tables_dir, "labels"))


def use_small_batches(spark: SparkSession) -> None:
    """From now on, send at most a thousand rows at a time to Python.

    An executor and its Python workers hold a batch several times over, and keep
    the memory.  Ten thousand whole texts, Spark's default, take some hundred MB.
    """
    rows = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(rows)) <= BATCH_ROWS:
        spark.conf.set(rows, BATCH_ROWS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    use_small_batches(spark)
    good = table(spark, tables_dir, "labels").where("quality = 1")
    kept = score_quality(docs, learn_quality(docs, good), with_text=True).where("predicted = 1")
    return kept.select(docs.columns)


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents without a letter of text, whose language is a toss-up, or in a language not learned.

    Three of four parts are learned from.  The fourth shows how long the code
    of a known language is: texts whose code is longer by half than that of 99
    in 100 rightly identified ones are in none of them.
    """
    use_small_batches(spark)
    trees = learn_languages(docs.where(fold("doc_id", 4) != 2))
    held_out = identify_languages(docs.where(fold("doc_id", 4) == 2), trees, with_text=False, with_bits=True).where("lang_pred = lang")
    usual = held_out.agg(F.percentile_approx("bits_per_byte", 0.99, 10_000)).first()[0]
    judged = identify_languages(docs, trees, with_text=True, with_bits=True).where("lang_pred <> 'und' and score >= 0.5")
    return judged.where(F.col("bits_per_byte") <= (float("inf") if usual is None else 1.5 * usual)).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, or any if none has an id.

    Rows that repeat are copies of each other.  Texts without a word are copies of nothing and stay.
    """
    use_small_batches(spark)
    rows = numbered(docs)
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")
    grouped = stored(rows.select("row_id", "document.doc_id").join(copy_groups(rows), "row_id"), "copy-groups")
    first = grouped.groupBy("cluster").agg(F.min(order).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = stored(grouped.join(first, "cluster").where("row_id <> first.row_id").select("row_id"), "dropped-copies")
    return rows.join(small(copies), "row_id", "left_anti").select("document.*")


def mask_private_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the kind of personal data in place of each find; n_chars follows the new text."""
    use_small_batches(spark)
    masked = with_masked(docs, learn_spans(labelled_by_patterns(docs))).withColumn("text", F.coalesce("masked", "text"))
    return masked.withColumn("n_chars", F.when(F.col("masked").isNull(), F.col("n_chars")).otherwise(F.length("text"))).select(docs.columns)


def sized(docs: DataFrame) -> DataFrame:
    """Texts with their size in bytes and an end mark; near copies of each other are one cluster."""
    rows = numbered(docs.select("doc_id", "source", "text"))
    found = minhash_copies(rows.select(F.col("row_id").alias("doc_id"), "document.text"), STAGE_PERCENT, STAGE_SHINGLE_WORDS)
    copies = stored(found.where("not kept").select(F.col("doc_id").alias("row_id"), F.col("component_id").alias("cluster")), "near-copies")
    clusters = stored(copies.union(copies.select(F.col("cluster").alias("row_id"), "cluster").distinct()), "clusters")
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    return rows.select("row_id", "document.*").withColumn("size", size).join(small(clusters), "row_id", "left").select("doc_id", "source", "text", "size", "cluster")


def pack_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack texts into sequences, each piece with its place and its own bytes."""
    use_small_batches(spark)
    return pack(sized(docs), with_text=True)
