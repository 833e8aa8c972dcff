"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
data directory. All stages except the last preserve their input columns. See each stage's operator for how it
handles null or empty text, null ids and sources, duplicate rows, extra columns and empty input.
"""

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payloom.llm import queries
from payloom.llm.common.rows import passthrough_column, unwrap_columns, wrap_columns
from payloom.llm.line_templates import drop_template_lines
from payloom.llm.mixing import mix_sources
from payloom.llm.packing.islands import pack_pieces
from payloom.llm.simhash.dedup import drop_near_duplicates
from payloom.llm.toxicity import drop_toxic
from payloom.runtime.filesystem import FileSystem, literal_glob
from payloom.runtime.scratch import new_scratch_path, scratch_scope


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labels in ``sf_dir``."""
    return drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def remove_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop recurring boilerplate lines and update ``n_chars``.

    Each line template is kept in the first document that contains it. Otherwise a cluster of near-duplicates,
    whose lines all recur, would be removed entirely instead of leaving one representative.
    """
    cleaned_df = drop_template_lines(
        wrap_columns(docs, "doc_id", "text"), keep_first=True
    )
    updated_columns = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        length = F.when(F.col("lines_dropped") > 0, F.length("text")).otherwise(
            passthrough_column("n_chars")
        )
        updated_columns["n_chars"] = length.cast(docs.schema["n_chars"].dataType)
    return unwrap_columns(cleaned_df, **updated_columns)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_HAMMING_DISTANCE
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Weight each source by the square root of its size, then shuffle. Upsampled copies keep the original id."""
    return unwrap_columns(mix_sources(wrap_columns(docs, "doc_id", "text", "source")))


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each document copy, with its token ``ids`` and position in a 4096-token sequence."""
    packed_df = pack_pieces(queries.document_pieces(docs), queries.SEQUENCE_TOKENS)
    return packed_df.select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_boilerplate_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_to_target_weights),
    ("best_fit_packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes Parquet to ``output_dir/<stage>`` (in the shared directory by default), which the next
    stage reads. Passing the output directory of an interrupted run resumes it after the last completed stage.
    Nothing is overwritten: if a stage left partial output, the retry writes to ``<stage>-2``, and so on.
    """
    output_dir = output_dir or new_scratch_path(spark, "corpus")
    files = FileSystem(spark, output_dir)
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = _resolve_attempt_dir(files, f"{output_dir}/{name}")
        if not files.exists(stage_dir):
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(stage_dir)
        docs = spark.read.parquet(literal_glob(stage_dir))
    return docs


def _resolve_attempt_dir(files: FileSystem, first: str) -> str:
    """Return the directory of the stage's successful attempt, or an unused path for the next attempt."""
    attempt_dirs = (
        f"{first}-{attempt}" if attempt > 1 else first for attempt in count(1)
    )
    return next(
        path
        for path in attempt_dirs
        if files.exists(f"{path}/_SUCCESS") or not files.exists(path)
    )
