"""Queries that run each operator on its full table with production settings and return reports comparable across runs."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    first,
    inline,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from quadrangle.llm.capture_index import index_captures, resolve_revisits
from quadrangle.llm.chat_format import build_chat_windows, parse_turns, unescape
from quadrangle.llm.corpus import null_to_empty, read_table
from quadrangle.llm.decontamination import flag_contamination
from quadrangle.llm.embedding_dedup import embedding_components
from quadrangle.llm.language_id import fit_language_model, identify_languages
from quadrangle.llm.line_dedup import remove_common_lines
from quadrangle.llm.minhash_dedup import near_duplicate_components
from quadrangle.llm.packing import pack_documents
from quadrangle.llm.substring_dedup import remove_repeated_substrings
from quadrangle.llm.tokenizing import ID_TYPE, read_tokenizer
from quadrangle.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from quadrangle.llm.warc import write_archives
from quadrangle.session import new_temp_path

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
URL_RULES = (
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings into connected components at cosine similarity >= 0.9, and keep the smallest id of each."""
    return embedding_components(
        read_table(spark, data_dir, "embeddings"), threshold=0.9
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's languages, using a model trained without the 25% marked ``held_out``."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(2)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), model).drop(
        "text"
    )


def repeated_substrings(
    spark: SparkSession, data_dir: str, *, spill_dir: str | None = None
) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes, and report removal counts and a checksum per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = octet_length(null_to_empty("text")).cast("long")
    return remove_repeated_substrings(docs, min_length=400, spill_dir=spill_dir).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences using the production tokenizer."""
    return pack_documents(
        docs,
        read_tokenizer(TOKENIZER, tokenizer_dir),
        end_id=END_OF_DOCUMENT,
        capacity=4096,
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 4,096-token sequences, and report each piece's location and token id checksum."""
    sequences = training_sequences(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    pieces = sequences.select("sequence_id", "token_ids", inline("pieces"))
    ids = substring(
        "token_ids",
        col("offset") * ID_TYPE.itemsize + 1,
        col("length") * ID_TYPE.itemsize,
    )
    checksum = crc32(ids).alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have Jaccard similarity >= 0.8, and keep one per cluster."""
    return near_duplicate_components(
        read_table(spark, data_dir, "documents"), shingle_words=4, threshold=0.8
    )


def archived_captures(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Archive the pages as WARC files, read them back into one sorted index, and report each page's record.

    Without ``output_dir``, the archives are temporary and last only for the lifetime of the application.
    """
    archive_dir = output_dir or new_temp_path(spark, "warc")
    manifest = write_archives(
        read_table(spark, data_dir, "pages"), archive_dir, captured_at=datetime.now(UTC)
    )
    captures = resolve_revisits(index_captures(manifest))
    return captures.select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
    )


def common_lines_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines of 20+ characters found in 3+ documents, and report line counts and a checksum per document.

    Each common line is retained only in the document with the largest id.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    stripped = remove_common_lines(docs, min_length=20, min_documents=3)
    return stripped.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL by the longest matching rule, falling back to similarity to rule-matched URLs."""
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    ).drop("url")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least 80% of a benchmark item's five-word shingles."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    flagged = flag_contamination(
        docs, read_table(spark, data_dir, "benchmark"), shingle_words=5, threshold=0.8
    )
    return flagged.select(
        "doc_id",
        "contaminated",
        size("matches").cast("long").alias("n_items"),
        zeroifnull(array_max("matches.containment")).alias("containment"),
        array_join(col("matches.item_id").cast("array<string>"), ",").alias("items"),
    )


def conversation_digests(windows: DataFrame) -> DataFrame:
    """Parse formatted windows, and hash each conversation's turns and the text selected by its loss mask.

    Single-window conversations are hashed before the shuffle. Partial SHA-256 digests cannot be merged, so unlike the
    formatting step, this collects the full text of each multi-window conversation into one row.
    """

    def concat(parts: Column) -> Column:
        return array_join(parts, "")

    def hash_texts(turn_text: Column, loss_text: Column) -> Column:
        return struct(
            sha2(turn_text, 256).alias("turns_sha256"),
            sha2(loss_text, 256).alias("loss_sha256"),
        )

    turns = F.filter(parse_turns(col("text")), lambda _, i: i >= col("n_repeated"))
    turn_text = concat(
        transform("turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit("")))
    )
    targets = transform(
        "loss_spans", lambda span: substring("text", span["start"] + 1, span["length"])
    )
    parsed = windows.withColumn("turns", turns).withColumns(
        {"said": turn_text, "loss": unescape(concat(targets))}
    )

    is_single_window = (col("first_turn") == 0) & col("is_last")
    single_window_digest = first(
        when(is_single_window, hash_texts(col("said"), col("loss")))
    )
    ordered = sort_array(
        collect_list(when(~is_single_window, struct("first_turn", "said", "loss")))
    )
    totals = parsed.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        coalesce(
            single_window_digest,
            hash_texts(concat(ordered["said"]), concat(ordered["loss"])),
        ).alias("digest"),
        F.sum(length("loss")).alias("loss_chars"),
        F.sum(length("text")).alias("formatted_chars"),
        count("*").alias("n_windows"),
    )
    return totals.select(
        "conv_id",
        "n_turns",
        "digest.turns_sha256",
        "loss_chars",
        "digest.loss_sha256",
        "formatted_chars",
        "n_windows",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format all conversations as 4,096-token windows, then parse them back and report their digests."""
    return conversation_digests(
        build_chat_windows(read_table(spark, data_dir, "conversations"))
    )
