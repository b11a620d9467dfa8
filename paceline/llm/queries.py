"""Named jobs over a data folder, with the parameters used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from paceline.llm import (
    hard_negatives, language_id, license_scan, minhash_dedup, mixing, packing, quality_crf, quality_divergence, sharding, simhash_dedup, token_alignment, token_totals, topk_search, toxicity_cnn, vectors,
)
from paceline.llm.stored import stored

#: Most labelled documents of each class, and characters of each, that classifiers are trained on.
TRAINING_DOCUMENTS = 1500
TRAINING_CHARS = 8000
QUALITY_THRESHOLD = 0.3
#: Documents of each language, on average, that language models are trained on.
LANGUAGE_DOCUMENTS = 500

#: Words of a shingle, and most differing bits of linked fingerprints.
SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def vocabulary_file(name: str) -> str:
    """A public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all documents: doc_id, fingerprint, component_id (the smallest id of the group)."""
    return simhash_dedup.near_duplicates(table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_DISTANCE)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share four fifths of their word pairs: doc_id, n_shingles, component_id, kept (one per group)."""
    return minhash_dedup.near_duplicates(table(spark, data_dir, "documents"), shingle_words=2, percent=80)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors nearest to every fiftieth: query_id, rank, vec_id, score.

    Components are compared in steps of 1/256, so scores are exact integers.
    Vectors with a null or non-finite component take no part.
    """
    rows = table(spark, data_dir, "embeddings").select("vec_id", F.transform("embedding", lambda x: x.cast("double")).alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    steps = rows.where(finite).select("vec_id", F.transform("vector", lambda x: F.floor(256 * x)).alias("vector"))
    found = topk_search.top_k(steps, F.col("vec_id") % 50 == 0, 5, "vec_id", "vector")
    return found.withColumnRenamed("id", "vec_id")


def mined_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives of every hundredth vector: anchor_id, positive_id, rank, negative_id and both scores.

    Ten for each of its five nearest neighbours of the same label, scoring 30 to
    90 per cent of what that neighbour scores. Components are compared in steps
    of 1/256, so scores are exact integers.
    """
    steps = embeddings.select("vec_id", "label", vectors.whole_steps(F.col("embedding"), 256).alias("vector"))
    return hard_negatives.mine(steps, F.col("vec_id") % 100 == 0, 5, 10, (30, 90), "vec_id", "vector", "label")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of near equal size: doc_id, size, text_crc32, law, shard, slot, grown_shard."""
    rows = sharding.shard_documents(table(spark, data_dir, "documents"), shards=16)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies align in every document.

    doc_id, n_a and n_b (tokens), n_groups, n_links, n_best and count_sum (see
    `token_alignment.with_link_scores`), and a checksum of the groups.
    """
    files = vocabulary_file("byte_bpe_50k.json"), vocabulary_file("piece_bpe_32k.model")
    aligned = token_alignment.align_tokens(table(spark, data_dir, "documents"), *files)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = stored(aligned.select("doc_id", "n_a", "n_b", "links", digest.alias("groups_sha256")), "aligned")
    scored = token_alignment.with_link_scores(aligned, token_alignment.count_links(aligned, *files), *files)
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Documents packed into sequences of up to 4096 tokens: one row per piece, with a checksum of its token ids."""
    pieces = packing.pack_documents(documents, vocabulary_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset", "context", "step")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as full token sequences; see `packed_pieces`."""
    return packed_pieces(table(spark, data_dir, "documents"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses named in every document.

    doc_id, n_words, n_base, first_word and last_word (places of the fixed
    phrases), base_labels, labels (those of all rules) and score.
    """
    found = license_scan.scan_licenses(table(spark, data_dir, "documents"))
    starts = F.col("phrases.first")

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        "doc_id", F.col("words").alias("n_words"), F.size("phrases").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"), joined(F.col("phrases.label")).alias("base_labels"),
        joined(F.concat("phrases.label", "matches.label")).alias("labels"), "score", "matches")


def document_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances to the nearest language and the verdict of the quality rules for every document."""
    documents = table(spark, data_dir, "documents")
    return quality_divergence.judge_documents(documents, quality_divergence.language_references(documents))


#: Target weights of the training mix, by level; sources weigh the same.
MIX_WEIGHTS = {
    "domain": {"note": 0.2, "article": 0.5, "long": 0.3},
    "lang": {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2},
}


def tokens_per_byte(documents: DataFrame) -> dict[str | None, float]:
    """Tokens for each byte of text by language, counted over all documents; the key None has the overall rate."""
    language = F.coalesce("lang", F.lit(""))
    tokens = token_totals.count_tokens(documents, language, vocabulary_file("word_bpe_49k.json"))
    lengths = documents.where("text != ''").groupBy(language.alias("group")).agg(F.sum(F.octet_length("text")).alias("length"))
    sizes = {r["group"]: (r["tokens"] or 0, r["length"]) for r in lengths.join(tokens, "group", "left").collect()}
    total, length = (sum(column) for column in zip((0, 0), *sizes.values(), strict=True))
    return {None: total / length if length else 0.25} | {key: own / size for key, (own, size) in sizes.items()}


def _mix_settings(documents: DataFrame) -> dict:
    """Levels, weights and sizes in tokens of the training mix."""
    rates = tokens_per_byte(documents)
    rate = F.lit(rates.pop(None))
    for language, own in rates.items():
        rate = F.when(F.coalesce("lang", F.lit("")) == language, F.lit(own)).otherwise(rate)
    size = F.octet_length("text") * rate
    domain = F.when(size < 250, "note").when(size < 2500, "article").otherwise("long")
    return {"levels": {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, "weights": MIX_WEIGHTS, "tokens": size}


def mixed_documents(documents: DataFrame, share: float, epochs: int) -> DataFrame:
    """Documents mixed by length class, language and source."""
    return mixing.mix_documents(documents, **_mix_settings(documents), share=share, epochs=epochs)


def mixed_totals(documents: DataFrame, mixed: DataFrame, share: float, epochs: int) -> DataFrame:
    """Target and selected tokens in every branch of what `mixed_documents` returned for the same arguments."""
    return mixing.mix_totals(documents, mixed, **_mix_settings(documents), share=share, epochs=epochs)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """A mix of half of the corpus's tokens, each document used up to twice: the chosen documents with their epoch."""
    return mixed_documents(table(spark, data_dir, "documents"), share=0.5, epochs=2)
