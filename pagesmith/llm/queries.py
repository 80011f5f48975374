"""The package's jobs over the corpus tables: each takes ``(spark, data_dir)``, runs one
operator over a whole table and returns one row per document, pair or piece."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pagesmith.llm import bpe, edit_counts, ngram_model, packing, quality, secrets, sentence_pieces, simhash, token_files, url_rules, vector_search
from pagesmith.llm.encoder import shared_vocabulary
from pagesmith.session import checkpointed, read_table, ship_package, stored, work_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def masked_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document before and after its personal data are masked. The words'
    token counts are stored with the texts, and masking works on what is stored."""
    ship_package(spark)
    shared = shared_vocabulary(spark)
    counted = stored(edit_counts.with_leaves(documents(spark, data_dir).select("doc_id", "text"), shared))
    before = counted.withColumn("n_tokens_before", edit_counts.token_sum("leaves"))
    masked = edit_counts.edited(before, edit_counts.masking_edits, shared)
    return masked.select("doc_id", "n_edits", "n_tokens_before", edit_counts.token_sum("leaves").alias("n_tokens"), "encoded_chars")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of the ids and of the text."""
    ship_package(spark)
    shared = shared_vocabulary(spark)
    rows = bpe.decoded(bpe.encoded(documents(spark, data_dir), shared), shared)
    return rows.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces in sequences of 2,048 tokens."""
    pieces = packing.pack(documents(spark, data_dir), length=2048, end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's ids written to token files in order of ``doc_id`` and read back."""
    path = work_path(spark, "token_files", fresh=True)
    token_files.write_token_files(documents(spark, data_dir), path, end_id=1)
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash of three-word shingles and the group of near copies, two
    bits apart or less, that it belongs to."""
    found = simhash.near_copies(documents(spark, data_dir), shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vectors with the highest inner product for every hundredth vector."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", vector_search.whole_components("embedding").alias("vector"))
    return vector_search.top_matches(vectors, is_query=F.col("vec_id") % 100 == 0, k=10)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality signals and whether the adaptive rules keep it."""
    docs = documents(spark, data_dir).select("doc_id", "lang", "source", "text")
    signalled = checkpointed(quality.with_signals(docs).drop("text"))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    verdicts = quality.judged(signalled, quality.thresholds(signalled))
    return verdicts.select("doc_id", *[F.col(f"signals.{n}").alias(n) for n in names], "base_failed", "kept")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's secrets: counts of the known forms and the places of all."""
    found = checkpointed(secrets.with_spans(documents(spark, data_dir).select("doc_id", "text")).drop("text"))
    spans = secrets.all_spans(secrets.cutoffs(found))
    places = lambda of: F.array_join(F.transform(of, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    kinds = F.transform("known", lambda s: s["kind"])
    counts = [(F.size("known") - F.size(F.array_remove(kinds, kind))).cast("bigint").alias(f"n_{kind}") for kind in secrets.FORMS]
    return found.select("doc_id", *counts, F.sha2(places(F.col("known")), 256).alias("base_sha256"), places(spans).alias("spans"))


#: Hosts and paths that are decided by hand; the longest that fits a URL holds.
URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's URL judged by the listed rules, else by rules mined from them."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_rules.judged(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability under a model of four fifths of the documents."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    return ngram_model.scores(documents(spark, data_dir), held_out)


def piece_encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded to sentence pieces and decoded again, as digests of both."""
    ship_package(spark)
    shared = sentence_pieces.shared_pieces(spark)
    rows = sentence_pieces.decoded(sentence_pieces.encoded(documents(spark, data_dir), shared), shared)
    return rows.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
