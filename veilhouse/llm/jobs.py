"""Predefined jobs that run on a directory of corpus tables with production settings.

The directory contains ``documents`` (``doc_id``, ``text``, ``source``), ``labels`` (``doc_id``, ``quality``,
``toxic``), ``embeddings`` (``vec_id``, ``embedding``) and ``conversations`` (``conv_id``, ``turn``, ``role``,
``text``), each stored as ``<table>.parquet``. Some jobs summarize large outputs as counts and digests, which can be
used to compare runs.
"""

import hashlib
import os
from collections.abc import Iterable
from functools import partial
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    concat_ws,
    crc32,
    expr,
    floor,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    row_number,
    sha2,
    size,
    struct,
    to_json,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from veilhouse.llm import projection_forest, simhash
from veilhouse.llm.batches import Batches, map_batches
from veilhouse.llm.bpe import BytePairCodec
from veilhouse.llm.byte_bpe import ByteLevelCodec
from veilhouse.llm.chat_format import INSTRUCT, ChatTemplate, format_chats
from veilhouse.llm.chat_repair import COUNTS, repair_conversations
from veilhouse.llm.mixing import Mix
from veilhouse.llm.pivot_search import PivotIndex
from veilhouse.llm.quality import CompressionClassifier
from veilhouse.llm.secret_scan import SecretScan
from veilhouse.llm.token_files import read_token_files, write_token_files
from veilhouse.llm.toxicity import ToxicityClassifier
from veilhouse.llm.vectors import is_finite, quantize
from veilhouse.llm.whitening import Whitening
from veilhouse.sources.scratch import new_scratch_path

# Minimum score for a document to be classified as high quality or as toxic.
THRESHOLD = 0.3

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
MIN_COSINE = 0.9

# Quantization scale (steps per unit) and zero point applied to embeddings before whitening.
GRID_STEPS = 64
GRID_ORIGIN = 1_000_000
COMPONENTS = 32

# Tokenizer file names, relative to the directory set by the TOKENIZER_DIR environment variable.
TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_multi_50k.tiktoken"
END_ID = 1

_CHAT_DIGESTS = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"


def table_path(folder: str, name: str) -> str:
    """Return the Parquet path of a corpus table."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table."""
    return spark.read.parquet(table_path(folder, name))


def tokenizer_file(folder: str | None = None, name: str = TOKENIZER) -> str:
    """Return the path of a production tokenizer file."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a compression classifier, holding out 20% of the labels for evaluation."""
    documents = read_table(spark, folder, "documents")
    held_out = _is_held_out(5, 0)
    classifier = CompressionClassifier.fit(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    return _select_predictions(
        classifier.score(documents.select("doc_id", "text")), held_out
    )


def train_toxicity_classifier(spark: SparkSession, folder: str) -> ToxicityClassifier:
    """Train the toxicity classifier on 75% of the labels."""
    labels = read_table(spark, folder, "labels").filter(~_is_held_out(4, 2))
    return ToxicityClassifier.fit(read_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the toxicity of every document, holding out 25% of the labels for evaluation."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return _select_predictions(
        train_toxicity_classifier(spark, folder).score(documents), _is_held_out(4, 2)
    )


def plan_mix(documents: DataFrame) -> Mix:
    """Plan a mix the size of the corpus, assigning source weights 1, 2, 3, 1, ... in name order."""

    def get_source_weight(source: Column) -> Column:
        return (row_number().over(Window.orderBy(source.asc_nulls_last())) - 1) % 3 + 1

    return Mix.plan(documents, get_source_weight)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words sampled from each document, including repeats, and its source's target size."""
    allocation = plan_mix(read_table(spark, folder, "documents")).allotment()
    return allocation.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "copies",
        "source",
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Run an exact top-10 inner product search for every 100th embedding, on vectors quantized to steps of 1/1024."""
    vector = quantize(col("embedding"), 1024)
    vectors = read_table(spark, folder, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return PivotIndex.build(vectors).search(
        vectors.filter(col("vec_id") % 100 == 0), k=10
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity and flag the one to keep in each cluster."""
    return projection_forest.find_near_duplicates(
        read_table(spark, folder, "embeddings"), MIN_COSINE
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Whiten all finite embeddings, returning one row per embedding and component along with fit diagnostics."""
    vector = transform(
        "embedding",
        lambda value: floor(value.cast("double") * GRID_STEPS) + GRID_ORIGIN,
    )
    finite_embeddings = read_table(spark, folder, "embeddings").filter(
        is_finite(col("embedding"))
    )
    vectors = finite_embeddings.select("vec_id", vector.alias("vector"))
    model = Whitening.fit(vectors, COMPONENTS)
    derived_columns = {
        "deviation": model.deviation(col("vector")),
        "components": model.whitened(col("vector")),
    }
    per_component = vectors.withColumns(derived_columns).select(
        "vec_id", "deviation", posexplode("components")
    )
    return per_component.select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(model.count).cast("bigint").alias("n"),
        "deviation",
        col("col").alias("whitened"),
        get(lit(model.explained).cast("array<double>"), "pos").alias("explained"),
        lit(model.identity_error(vectors)).alias("identity_error"),
    )


def tokenize_documents(documents: DataFrame) -> DataFrame:
    """Return each document's token count, digests of its token IDs and decoded text, and the packed ``ids``."""
    round_trip = BytePairCodec.from_file(tokenizer_file()).round_trip()
    return documents.select("doc_id", round_trip.alias("coded")).selectExpr(
        "doc_id",
        "length(coded.ids) div 4 AS n_tokens",
        "sha2(coded.ids, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
        "coded.ids",
    )


def byte_pair_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with BPE, returning token counts and digests."""
    return tokenize_documents(read_table(spark, folder, "documents")).drop("ids")


def byte_level_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with byte-level BPE, returning token counts and digests."""
    documents = read_table(spark, folder, "documents")
    codec = ByteLevelCodec.from_file(
        spark, tokenizer_file(name=BYTE_RANKS)
    ).remembering(documents)
    return documents.select("doc_id", codec.encode().alias("ids")).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(btrim(to_json("ids"), lit("[]")), 256).alias("ids_sha256"),
        sha2(codec.decode(col("ids")), 256).alias("decoded_sha256"),
    )


def text_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents by the Hamming distance between their SimHash fingerprints."""
    clusters = simhash.near_duplicates(
        read_table(spark, folder, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def scan_documents_for_secrets(documents: DataFrame) -> SecretScan:
    """Scan a corpus for secrets, treating each document as a separate repository owned by its source."""
    return SecretScan.of(documents, repository=col("doc_id"), owner=col("source"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """List the secret spans in each document, with counts by kind and verdict."""

    def count_spans(field: str, value: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span[field] == value))
            .cast("bigint")
            .alias(f"n_{value}")
        )

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return (
        scan_documents_for_secrets(read_table(spark, folder, "documents"))
        .spans()
        .select(
            "doc_id",
            *(count_spans("kind", kind) for kind in ("assign", "access", "hex")),
            sha2(
                format_spans(F.filter("spans", lambda span: span["certain"])), 256
            ).alias("base_sha256"),
            format_spans(col("spans")).alias("spans"),
            *(
                count_spans("verdict", verdict)
                for verdict in ("live", "shared", "example", "placeholder")
            ),
        )
    )


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Format every conversation as training text with loss mask spans."""
    record = to_json(struct("role", "text"), {"ignoreNullFields": "false"}).alias(
        "record"
    )
    turns = read_table(spark, folder, "conversations")
    return format_chats(turns.select("conv_id", col("turn").alias("position"), record))


def chat_digests(records: DataFrame, template: ChatTemplate = INSTRUCT) -> DataFrame:
    """Format chat records, then parse the output to hash each conversation's turns and the text in its loss spans.

    Digests are order-sensitive, so each conversation is streamed row by row through a single task.
    """
    formatted_chats = format_chats(records, template, together=True)
    schema = to_arrow_schema(StructType.fromDDL(_CHAT_DIGESTS))
    return map_batches(
        formatted_chats, partial(_digest_chat_batches, template, schema), _CHAT_DIGESTS
    )


def repaired_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the structure of every conversation, reporting the defects found and the edits applied."""
    return repair_conversations(read_table(spark, folder, "conversations"))


def repair_digests(
    turns: DataFrame, expected_ids: DataFrame, **options: object
) -> DataFrame:
    """Repair conversations and return each one's counts, ``audit`` and a digest of its repaired turns.

    Digests are order-sensitive, so the sections of a long conversation are streamed through a single task.

    :param expected_ids: rows whose ``conv_id`` must appear in the output even if the conversation has no turns.
    :param options: keyword arguments passed to ``repair_conversations``.
    """
    transcript = expr("transform(turns, turn -> concat(turn.role, ':', turn.text))")
    sections = repair_conversations(turns, **options).withColumn("turns", transcript)
    digest = sha2(array_join("turns", "\n"), 256).alias("repaired_sha256")
    unsplit_digests = sections.filter("is_whole").select(
        "conv_id", *COUNTS, "audit", digest
    )
    sorted_sections = (
        sections.filter("NOT is_whole")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "section")
    )
    schema = unsplit_digests.schema.toNullable()
    merged_digests = map_batches(
        sorted_sections,
        partial(_merge_sections, to_arrow_schema(schema)),
        schema.toDDL(),
    )
    missing_ids = (
        expected_ids.select("conv_id")
        .distinct()
        .exceptAll(turns.select("conv_id").distinct())
    )
    defaults = [*(lit(0) for _ in COUNTS), lit(""), sha2(lit(""), 256)]
    return unsplit_digests.union(merged_digests).union(
        missing_ids.select("conv_id", *defaults)
    )


def token_export(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Export all documents to binary token files, then read back each one's start offset, token count and checksum.

    :param output: a new directory for the files. Defaults to a scratch path that lasts until the application exits.
    """
    output = output or new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"), output, tokenizer_file(), END_ID
    )
    exported_tokens = read_token_files(spark, output, as_bytes=True)
    return exported_tokens.selectExpr(
        "doc_id", "start", "length(ids) div 4 AS n_tokens", "crc32(ids) AS ids_crc32"
    )


def _is_held_out(folds: int, fold: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def _select_predictions(scored: DataFrame, held_out: Column) -> DataFrame:
    predicted = (col("score") >= THRESHOLD).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _digest_chat_batches(
    template: ChatTemplate, schema: pa.Schema, batches: Batches
) -> Batches:
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    digests = (
        {"conv_id": key, **_digest_conversation(template, group)}
        for key, group in groupby(rows, itemgetter("conv_id"))
    )
    for chunk in batched(digests, 10_000):
        yield pa.RecordBatch.from_pylist(list(chunk), schema)


def _digest_conversation(template: ChatTemplate, rows: Iterable[dict]) -> dict:
    turns_digest = hashlib.sha256()
    loss_digest = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for row in rows:
        counts["formatted_chars"] += len(row["text"])
        for role, text in template.turns(row["text"]):
            counts["n_turns"] += 1
            turns_digest.update(f"{role}\n{text}\n".encode())
        for span in row["loss"]:
            text = template.unescape(row["text"][span["start"] : span["end"]])
            counts["loss_chars"] += len(text)
            loss_digest.update(text.encode())
    return {
        **counts,
        "turns_sha256": turns_digest.hexdigest(),
        "loss_sha256": loss_digest.hexdigest(),
    }


def _merge_sections(schema: pa.Schema, batches: Batches) -> Batches:
    rows = (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )
    for conv_id, sections in groupby(rows, itemgetter("conv_id")):
        counts, audit, digest, separator = (
            dict.fromkeys(COUNTS, 0),
            [],
            hashlib.sha256(),
            "",
        )
        for section in sections:
            counts = {name: total + section[name] for name, total in counts.items()}
            audit.append(section["audit"])
            for turn in section["turns"]:
                digest.update(f"{separator}{turn}".encode())
                separator = "\n"
        row = {
            "conv_id": conv_id,
            **counts,
            "audit": "".join(audit),
            "repaired_sha256": digest.hexdigest(),
        }
        yield pa.RecordBatch.from_pylist([row], schema)
