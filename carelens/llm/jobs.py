"""Jobs over the ``documents`` table of a data folder, ``job(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import chat_format, conversation_repair, exact_dedup, host_quality, language_model, lexical_search, line_dedup, mixing, packing
from carelens.llm import secrets, sharding, simhash, token_counts
from carelens.llm.shared import read_documents, shared_folder
from carelens.session import materialize

#: Shards that a corpus is written to, and the version under which token counts are kept.
SHARDS = [f"shard-{i:03d}" for i in range(64)]
TOKENIZER_VERSION = "word_bpe_49k"
#: Parts in which the token totals take in a table.
LOADS = 4


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the training mix takes each document."""
    return mixing.mix_sources(read_documents(spark, data_dir)).drop("source")


def find_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in each document: counts of the base kinds, a digest of their places, and all places."""
    found = secrets.find_secrets(read_documents(spark, data_dir))
    base = F.filter("spans", lambda s: s["number"] < len(secrets.BASE_RULES))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")

    def count(name: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["name"] == name)).cast("long").alias(f"n_{name}")

    counts = [count(rule.name) for rule in secrets.BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text but for white space, and which of them stays."""
    return exact_dedup.exact_duplicates(read_documents(spark, data_dir))


def place_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of each document."""
    return sharding.place_documents(read_documents(spark, data_dir).select("doc_id"), SHARDS)


def token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and tokens by source and language, from a rollup that takes in the table in parts.

    One part comes a second time and changes nothing. Another one is taken back
    and counted anew, as revised documents are.
    """
    rollup = token_counts.TokenRollup(spark, shared_folder(spark, "token-counts"))
    docs, part = read_documents(spark, data_dir), F.pmod(F.xxhash64("doc_id"), F.lit(LOADS))
    for number in range(LOADS):
        counted = token_counts.count_tokens(docs.filter(part == number), TOKENIZER_VERSION)
        rollup.commit(f"part {number}", inserted=counted)
    rollup.commit("part 0", inserted=counted)
    rollup.commit("revised", inserted=counted, deleted=counted)
    return rollup.totals()


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of each document in training sequences of 4096 tokens."""
    return packing.pack_documents(read_documents(spark, data_dir))


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of each document under a model trained on four fifths of them."""
    docs = read_documents(spark, data_dir)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 1
    model = language_model.train_pair_model(docs.filter(~held_out))
    return model.score(docs).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"),
                                    "base_score", "score")


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of each document that the quality rules use, and whether it stays."""
    return host_quality.judge_documents(read_documents(spark, data_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def drop_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each document, those dropped because others repeat them, and a digest of what stays."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    runs = line_dedup.LineRuns(spark, shared_folder(spark, "line-runs"))
    line_dedup.add_in_batches(runs, docs)
    return runs.strip(docs, counts=("n_lines", "n_dropped")).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document, and the smallest id among its near-duplicates."""
    return simhash.near_duplicates(read_documents(spark, data_dir))


def search_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    items = spark.read.parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")
    return lexical_search.search(read_documents(spark, data_dir), items)


def repair_report(conv_ids: DataFrame, turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation, its cheapest edits, and a digest of it once repaired.

    There is a row for each of ``conv_ids``, also for those without ``turns``.
    """
    repairs = materialize(conversation_repair.find_repairs(turns))
    digests = conversation_repair.digest_turns(conversation_repair.repair_turns(turns, repairs)).withColumnRenamed("conv_id", "repaired_id")
    found = repairs.join(digests, repairs["conv_id"].eqNullSafe(digests["repaired_id"]), "left").withColumnRenamed("conv_id", "found_id")
    ids = conv_ids.select("conv_id").distinct()
    counts = [F.coalesce(F.col(c), F.lit(0)).alias(c) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return ids.join(found, ids["conv_id"].eqNullSafe(found["found_id"]), "left").select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))


def format_report(turns: DataFrame) -> DataFrame:
    """Digests of each conversation and of what the loss mask covers, read back from its formatted text."""
    formatted = chat_format.format_conversations(turns.withColumn("parts", chat_format.text_part(F.col("text"))))
    found = formatted.select("conv_id", F.length("formatted").cast("long").alias("formatted_chars"), chat_format.read_turns(F.col("formatted")).alias("read"),
                             chat_format.read_learned_text(F.col("formatted"), F.col("turns")).alias("learned"))
    lines = F.array_join(F.transform("read", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return found.select("conv_id", F.size("read").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
                        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
