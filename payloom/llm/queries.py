"""Entry points that run the corpus operators on the tables in a data directory with production settings."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.functions.evaluation import evaluate_once
from payloom.llm.chat import format_conversations, parse_turns, extract_loss_text
from payloom.llm.licenses.scan import scan_licenses
from payloom.llm.licenses.training import train_license_model
from payloom.llm.line_templates import drop_template_lines
from payloom.llm.mixing import mix_sources
from payloom.llm.packing.islands import assemble_sequences, pack_pieces
from payloom.llm.packing.pieces import tokenize_into_pieces
from payloom.llm.simhash.dedup import simhash_groups
from payloom.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model
from payloom.llm.vectors.dedup import embedding_groups
from payloom.llm.vectors.neighbours import build_index, search
from payloom.llm.warc.reader import locate_records, read_records, resolve_revisits
from payloom.llm.warc.writer import write_packages
from payloom.runtime.filesystem import literal_glob
from payloom.runtime.scratch import new_scratch_path

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1
TOKENIZER_NAME = "word_bpe_49k.json"
TOXICITY_THRESHOLD = 0.3
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet corpus table from the data directory without enforcing a schema."""
    return spark.read.parquet(literal_glob(f"{data_dir}/{name}.parquet"))


def document_pieces(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add a CRC-32 checksum of each piece's token ids.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_into_pieces(
        documents, tokenizer_path, END_OF_DOCUMENT_ID, SEQUENCE_TOKENS
    )
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Plan the packing of all documents into 4096-token sequences, aiming to minimise the sequence count.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    pieces = document_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pack_pieces(pieces.drop("ids"), SEQUENCE_TOKENS)


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of at most 4096 token ids, encoded as little-endian 32-bit integers.

    Columns: sequence_id, ids, length, documents.
    """
    pieces = document_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return assemble_sequences(pack_pieces(pieces, SEQUENCE_TOKENS))


def embedding_duplicates(
    spark: SparkSession, data_dir: str, min_cosine: float = 0.95
) -> DataFrame:
    """Group near-duplicate embeddings by cosine similarity and flag one representative per group to keep.

    Columns: vec_id, n_links, component_id, kept.
    """
    return embedding_groups(read_table(spark, data_dir, "embeddings"), min_cosine)


def mixed_sources(
    spark: SparkSession, data_dir: str, temperature: float = 2.0
) -> DataFrame:
    """Resample the sources into a shuffled mix the size of the corpus, using temperature sampling.

    At the default temperature, each source is weighted by the square root of its size.

    Columns: all document columns, target_share, rate, copy, shuffle_key.
    """
    return mix_sources(
        read_table(spark, data_dir, "documents"), temperature=temperature
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in five or more distinct texts from every document.

    Columns: doc_id, text, lines_dropped.
    """
    return drop_template_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as one text that parses back to its turns, with a loss mask selecting assistant text.

    Columns: conv_id, n_turns, text, segments.
    """
    return format_conversations(read_table(spark, data_dir, "conversations"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns parsed back from each text and the text its loss mask selects.

    Columns: conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed per turn), loss_chars,
    loss_sha256, formatted_chars.
    """
    parsed = (
        format_conversations(turns)
        .withColumn("turns", evaluate_once(parse_turns(F.col("text"))))
        .withColumn("learnt", evaluate_once(extract_loss_text(F.col("segments"))))
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn["role"], turn["text"], F.lit(""))
    )
    return parsed.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` falls in the 25% split held out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labelled documents, excluding the held-out split."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out())
    return train_toxicity_model(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity.

    Columns: doc_id, held_out, score, predicted.
    """
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(texts, toxicity_model(spark, data_dir))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def nearest_neighbours(
    spark: SparkSession, data_dir: str, count: int = 20, every: int = 20
) -> DataFrame:
    """Find the top ``count`` neighbours by inner product for each embedding whose id is divisible by ``every``.

    Self-matches are excluded.

    Columns: query_id, rank, vec_id, score.
    """
    embeddings = read_table(spark, data_dir, "embeddings")
    return search(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % every == 0), count
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licence families declared in each document's paragraphs.

    Columns: doc_id, licenses, findings.
    """
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(texts, train_license_model(texts)).drop("text")


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to ZIP packages of WARC records, then read them back and return each record's metadata.

    Columns: page_id, payload_bytes, payload_digest, record_type, refers_to.
    """
    archive_dir = output_dir or new_scratch_path(spark, "web-archive")
    records = read_records(
        locate_records(
            write_packages(read_table(spark, data_dir, "pages"), archive_dir)
        )
    )
    payload_cols = {
        "payload_bytes": F.octet_length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    metadata = records.withColumns(payload_cols).drop(
        "payload", "url", "date", "digest"
    )
    return resolve_revisits(metadata, tuple(payload_cols)).select(
        "page_id", *payload_cols, "record_type", "refers_to"
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose SimHash fingerprints over three-word shingles differ in at most three bits.

    Columns: doc_id, fingerprint (16 hex digits), component_id.
    """
    groups = simhash_groups(
        read_table(spark, data_dir, "documents"), SHINGLE_WORDS, MAX_HAMMING_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )
