"""Jobs that run the operators on the full tables of a corpus directory, with production settings.

The tables are ``documents`` (doc_id, text, ...), ``labels`` (doc_id, quality), ``embeddings``
(vec_id, embedding, label), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn,
role, text). Large outputs are reported as digests, which can be compared across runs or tools.
Vocabulary files are read from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import (
    bpe,
    chat_layouts,
    chat_template,
    html_content,
    jaccard,
    licenses,
    neighbours,
    packing,
    pii,
    quality,
    tokenizing,
    vector_dedup,
)
from tablewright.llm.digests import digest_parts
from tablewright.llm.embeddings import is_finite
from tablewright.llm.staging import materialize
from tablewright.sources import sizing
from tablewright.sources.tables import read_table

DOCUMENT_LIMITS = packing.SequenceLimits(tokens=2048, segments=128, max_padding=4)
INSTRUCTION_LIMITS = packing.SequenceLimits(tokens=2048, segments=8, loss_tokens=1536)

_END_OF_DOCUMENT_ID = 1
_PACKING_TOKENIZER = "byte_bpe_50k.json"
_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

_CHAT_KEY = ("conv_id", "part")

# Sequence ids of multipart conversations start here to avoid collisions with other sequences.
_MULTIPART_SEQUENCE_ID_OFFSET = 2**62

_HOLDOUT_PREDICATE = "crc32(string(doc_id)) % 5 = 0"


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences; return one row per chunk with its checksum."""
    chunks = pack_documents(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return chunks.drop("token_ids")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top ten neighbours by inner product for every hundredth embedding.

    Embeddings are quantized in steps of 1/1024.
    """
    finite_embeddings = _read_table(spark, data_dir, "embeddings").filter(
        is_finite("embedding")
    )
    quantized = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")))
    vectors = finite_embeddings.select("vec_id", quantized.alias("embedding"))
    return neighbours.knn_join(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII spans in each document, with counts and a digest of the base spans."""
    docs = _read_table(spark, data_dir, "documents")
    base_spans = F.filter("found", lambda span: span["base"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(base_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def serialize_spans(spans: Column) -> Column:
        span_strings = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(span_strings, ",")

    return docs.select("doc_id", pii.detect_pii_spans("text").alias("found")).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(serialize_spans(base_spans), 256).alias("base_sha256"),
        serialize_spans(F.col("found")).alias("spans"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license notices in each document and report their template coverage."""
    return licenses.scan_licenses(_read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality, holding out 20% of them from training."""
    scored = fit_quality_model(spark, data_dir).score(
        _read_table(spark, data_dir, "documents")
    )
    return scored.selectExpr(
        "doc_id", f"{_HOLDOUT_PREDICATE} AS held_out", "score", "predicted"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group embeddings that share a label and have a cosine similarity of at least 0.98."""
    return vector_dedup.find_near_duplicate_vectors(
        _read_table(spark, data_dir, "embeddings")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 0.75."""
    return jaccard.find_near_duplicate_groups(_read_table(spark, data_dir, "documents"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with byte-level BPE, and return digests of both results."""
    vocabulary = bpe.Vocabulary.read(
        _resolve_vocabulary_path(tokenizer_dir, _RANK_FILE)
    )
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    digests = bpe.encode(docs, vocabulary, and_decode=True).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(btrim(to_json(token_ids), '[]'), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    return materialize(digests)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page, using weights learned from pages with article markup."""
    pages = _read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return html_content.extract_text(pages, html_content.fit_content_model(pages))


def packed_conversations(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Format, tokenize and pack all conversations, with loss on the assistant turns.

    Each ``part`` of a very long conversation is a separate example; otherwise ``part`` is null.
    """
    chats = chat_layouts.aggregate_turns(read_table(spark, data_dir, "conversations"))
    tokenizer_file = _resolve_vocabulary_path(tokenizer_dir, _PACKING_TOKENIZER)

    def pack_chats(df: DataFrame, id_col: str) -> DataFrame:
        renamed = df.withColumnRenamed(id_col, "doc_id")
        formatted = chat_template.format_chats(renamed, key=["doc_id"])
        examples = tokenizing.encode_masked(formatted, tokenizer_file)
        chunks = packing.pack_examples(examples, INSTRUCTION_LIMITS)
        return chunks.withColumnRenamed("doc_id", id_col)

    single_part = chats.filter("part IS NULL")
    multipart = chats.filter("part IS NOT NULL")
    packed_parts = pack_chats(multipart, "part").join(
        multipart.select(*_CHAT_KEY), "part"
    )
    packed_parts = packed_parts.withColumn(
        "sequence_id", F.col("sequence_id") + _MULTIPART_SEQUENCE_ID_OFFSET
    )
    return pack_chats(single_part, "conv_id").unionByName(
        packed_parts, allowMissingColumns=True
    )


def chat_digests(records: DataFrame, part_col: str | None = None) -> DataFrame:
    """Format ``(conv_id, record)`` rows of any layout, parse them back and digest the result.

    Records numbered in ``part_col`` are combined, in that order, into one conversation per id.
    """
    part_number = F.col(part_col) if part_col else F.lit(None).cast("long")
    keyed_records = records.select("conv_id", part_number.alias("part"), "record")
    chats = chat_layouts.normalize_turns(keyed_records, key=_CHAT_KEY)
    parsed = chat_template.format_chats(chats, key=_CHAT_KEY).select(
        *_CHAT_KEY,
        chat_template.parse_turns("text").alias("turns"),
        F.array_join(chat_template.extract_loss_texts("text", "loss_spans"), "").alias(
            "masked"
        ),
        F.length("text").alias("formatted_chars"),
    )
    lines_expr = r"transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n'))"
    digest_inputs = parsed.selectExpr(
        *_CHAT_KEY,
        "bigint(size(turns)) AS n_turns",
        f"array_join({lines_expr}, '') AS turns_sha256",
        "bigint(length(masked)) AS loss_chars",
        "masked AS loss_sha256",
        "bigint(formatted_chars) AS formatted_chars",
    )
    return digest_parts(
        digest_inputs, *_CHAT_KEY, texts=["turns_sha256", "loss_sha256"]
    )


def fit_quality_model(spark: SparkSession, data_dir: str) -> quality.RuleEnsemble:
    """Fit a rule ensemble on the labelled documents, excluding the holdout set."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT ({_HOLDOUT_PREDICATE})")
    return quality.fit_rule_ensemble(_read_table(spark, data_dir, "documents"), labels)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents within ``DOCUMENT_LIMITS``; return chunks with token ids and a checksum."""
    tokenizer_file = _resolve_vocabulary_path(tokenizer_dir, _PACKING_TOKENIZER)
    return packing.pack_texts(
        docs, tokenizer_file, _END_OF_DOCUMENT_ID, DOCUMENT_LIMITS
    ).select(
        "doc_id",
        "start",
        "length",
        F.crc32("token_ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, repartitioning it if it is one small file that would run on a single core."""
    table = read_table(spark, data_dir, name)
    return sizing.repartition_if_small(table) if len(table.inputFiles()) == 1 else table


def _resolve_vocabulary_path(tokenizer_dir: str | None, name: str) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)
