"""Ready-to-run jobs: each applies one operator to a whole table of a data folder."""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lurelake.llm import ngram_lm, repeats
from lurelake.llm.common import checkpointed, read, remainder
from lurelake.llm.decontamination import find_benchmark
from lurelake.llm.embedding_dedup import near_duplicate_vectors
from lurelake.llm.html_text import extract_text
from lurelake.llm.language import identify_languages, learn_languages
from lurelake.llm.licenses import find_licenses
from lurelake.llm.manifest import leaf_digest, verify
from lurelake.llm.mixing import plan_mix
from lurelake.llm.ngram_join import similar_documents
from lurelake.llm.phrases import collocations
from lurelake.llm.pieces import decode, encode, load_model
from lurelake.llm.toxicity import labelled_texts, learn_lexicon, score_toxicity


def similar_document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class and number of links of every document."""
    return similar_documents(read(spark, data_dir, "documents", "doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix of sources takes from every document, and the shards that draw it."""
    plan = plan_mix(read(spark, data_dir, "documents", "doc_id", "text", "source"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).cast("long").alias("taken"), F.col("draws.shard").alias("shards"))


def vector_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate links and component of every embedding."""
    return near_duplicate_vectors(read(spark, data_dir, "embeddings", "vec_id", "embedding", "label"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three of four folds of the labelled ones."""
    docs = read(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = remainder(F.col("doc_id"), 4) == 2
    model = learn_languages(docs.where(~held_out).select("text", "lang"))
    return identify_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from four of five folds of the labelled ones."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    held_out = remainder(F.col("doc_id"), 5) == 0
    scores = score_toxicity(docs, learn_lexicon(labelled_toxicity(spark, data_dir, docs)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def labelled_toxicity(spark: SparkSession, data_dir: str, docs: DataFrame) -> DataFrame:
    """Texts to learn toxicity from: labelled rows outside the held-out fold."""
    labels = read(spark, data_dir, "labels", "doc_id", "toxic").where(remainder(F.col("doc_id"), 5) != 0)
    return labelled_texts(docs, labels)


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model score of every document, learned from nine of ten folds."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    held_out = remainder(F.col("doc_id"), 10) == 0
    model = ngram_lm.train(docs.where(~held_out))
    scores = checkpointed(ngram_lm.score(docs, model))
    model.remove()
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without passages that earlier documents hold."""
    return repeats.digest(repeats.remove_repeats(read(spark, data_dir, "documents", "doc_id", "text")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(read(spark, data_dir, "pages", "page_id", "url", "html"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of the item that they cover."""
    docs = read(spark, data_dir, "documents", "doc_id", "text")
    return find_benchmark(docs, read(spark, data_dir, "benchmark", "item_id", "text"))


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices and texts in all documents, with coverage and place."""
    return find_licenses(read(spark, data_dir, "documents", "doc_id", "text"))


def dataset_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merkle proof of every document, and whether the manifest notices its text in lower case, tried on every third one."""
    docs = read(spark, data_dir, "documents", "doc_id", "source", "lang", "n_chars", "text")
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    changed = F.when(remainder(F.col("doc_id"), 3) == 0, lower).otherwise(F.col("text"))
    fields = ["doc_id", "source", "lang", "n_chars"]
    return verify(docs.select("doc_id", F.col("lang").alias("group"), leaf_digest(*fields, "text").alias("leaf"), leaf_digest(*fields, changed).alias("found")))


def corpus_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest collocations of every language."""
    return collocations(read(spark, data_dir, "documents", "text", "lang"))


def document_pieces(spark: SparkSession, data_dir: str, model_file: str = "") -> DataFrame:
    """Digests of every document's pieces and of the text that they decode to.

    ``model_file`` is a SentencePiece model; by default the one in the folder that ``TOKENIZER_DIR`` names.
    """
    model = load_model(model_file or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoded = encode(read(spark, data_dir, "documents", "doc_id", "text"), model)
    numbers = F.array_join(F.col("ids").cast("array<string>"), " ")
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(numbers, 256).alias("ids_sha256"), F.element_at("ends", -1).cast("long").alias("n_bytes"), "ids")
    return decode(digests, model).withColumn("decoded_sha256", F.sha2("text", 256)).select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "n_bytes")
