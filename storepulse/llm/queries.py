"""The operators applied to the tables of a data folder.

Every function takes a session and the folder that holds ``documents``, ``pages`` and
``embeddings`` as Parquet, reads whole tables and whole texts, and returns the result as
a DataFrame. Vocabulary files are read from the folder in TOKENIZER_DIR.
"""

from __future__ import annotations

import hashlib
import os
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storepulse.llm import (
    byte_bpe, language_id, line_dedup, packing, resharding, secret_scan, simhash, spelling, spot_signatures, top_k,
    toxicity, vector_codes, warc,
)
from storepulse.session import shared_dir

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2
SHARDS = 40


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encodes every document and decodes its ids; digests of both."""
    ranks = byte_bpe.read_ranks(_vocabulary("byte_bpe_50k.tiktoken"))
    decoded = byte_bpe.decode(byte_bpe.encode(_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                          F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def lines_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that repeat earlier ones, and how many it lost."""
    return line_dedup.without_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def _remainder(parts: int):
    """Which of ``parts`` equal shares a document belongs to, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a third of the documents is held out from training."""
    documents = _table(spark, folder, "documents")
    model = language_id.learn(documents.where(_remainder(3) != 1))
    return language_id.identify(documents, model).select(
        "doc_id", (_remainder(3) == 1).alias("held_out"), "lang_pred", "score")


def toxicity_model(documents: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Trained on the labelled documents but for the fifth that is held out."""
    return toxicity.learn(documents.where(_remainder(5) != 0), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a fifth of the documents is held out from training."""
    documents = _table(spark, folder, "documents")
    model = toxicity_model(documents, _table(spark, folder, "labels"))
    return toxicity.score(documents, model).select(
        "doc_id", (_remainder(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 best matches of every hundredth vector by inner product."""
    vectors = top_k.whole_vectors(_table(spark, folder, "embeddings"))
    return top_k.top_k(vectors, vectors.where("id % 100 = 0"), 10)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of every document lies in the packed training sequences."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(documents: DataFrame, **memory: int) -> DataFrame:
    """Tokenizes documents, cuts overlong ones and packs the pieces; ``memory`` goes to ``packing.tokenize``."""
    tokens = packing.tokenize(documents, _vocabulary("word_bpe_49k.json"), END_OF_DOCUMENT, **memory)
    pieces = packing.windows(tokens, SEQUENCE_TOKENS).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, SEQUENCE_TOKENS)


def known_words() -> dict[str, float]:
    """Words that guessers know, from a vocabulary ordered by how common its tokens are."""
    return secret_scan.word_costs(byte_bpe.read_ranks(_vocabulary("byte_bpe_50k.tiktoken")))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.digest(secret_scan.scan(_table(spark, folder, "documents"), words=known_words()))


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and its group of near duplicates."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), words=3, distance=3)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all pages to web archives in the shared folder and lists what they hold.

    Size and digest of a response come from the payload as read back, those of a revisit from its headers.
    """
    archive = f"{shared_dir(spark)}/warc-{uuid4()}"
    warc.write_warc(_table(spark, folder, "pages"), archive)

    def page(column: str):
        return F.regexp_extract(column, r"<urn:page:(-?\d+)>", 1).try_cast("long")

    stored = F.col("payload").isNotNull()
    return (warc.read_warc(spark, archive).where(F.col("record_type").isin("response", "revisit"))
            .select(page("record_id").alias("page_id"),
                    F.when(stored, F.octet_length("payload")).otherwise(F.col("payload_bytes")).cast("long").alias("payload_bytes"),
                    F.when(stored, warc.base32(F.sha1("payload"))).otherwise(
                        F.regexp_replace("payload_digest", "^sha1:", "")).alias("payload_digest"), "record_type",
                    page("refers_to").alias("refers_to"), "target_uri"))


def spot_signature_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's spot signatures beside those of an edited text and of the next document."""
    return spot_signatures.compare_with_edit(_table(spark, folder, "documents"))


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Every repeated word of the documents with its usual form."""
    return spelling.spelling_forms(spelling.word_counts(_table(spark, folder, "documents")))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents to shards of nearly equal size and lists what each shard holds.

    The documents come in shards by content, which keeps equal texts together but is uneven.
    """
    documents = _table(spark, folder, "documents")
    by_content = F.pmod(F.xxhash64("text"), F.lit(SHARDS))
    written = resharding.write_shards(resharding.reshard(documents.select("doc_id", "text"), by_content, SHARDS),
                                      f"{shared_dir(spark)}/shards-{uuid4()}")
    text = F.coalesce("text", F.lit(""))
    return written.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"),
                          F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's code, what it loses, and the codebooks' digest."""
    vectors = vector_codes.usable(_table(spark, folder, "embeddings"))
    books = vector_codes.learn(vectors)
    shared_dir(spark)
    coded = vector_codes.with_group_error(vector_codes.encode(vectors, books, keep=("label",)).checkpoint(), "label")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.select("vec_id", F.lower(F.hex("code")).alias("code"), "error",
                        F.col("group_error").alias("label_error"), F.lit(digest).alias("codebooks_sha256"))
