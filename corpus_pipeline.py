"""From raw documents to token ids for training, in five stages.

``run`` applies the stages in turn. Each gets the documents that the one before kept, and its result
is stored before the next begins, so a failure costs one stage at most. All stages but the last
return documents with the columns they came with.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm.jaccard_join import near_duplicates
from portolan.llm.personal_data import find_personal_data, learn_field
from portolan.llm.sentencepiece_codec import encode_pieces
from portolan.llm.source_mixing import mix_documents
from portolan.llm.tables import stored, tokenizer_file
from portolan.llm.toxicity import labelled_sample, learn_terms, score_toxicity
from portolan.operators.versions import first_per_key
from portolan.sources import load


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity is under one half. Learns from a sample of the labelled documents; rows
    without text or id are kept, and repeated rows judged alike."""
    terms = learn_terms(labelled_sample(docs, load(spark, data_dir, "labels")))
    scored = score_toxicity(docs.select(F.struct(*docs.columns).alias("doc"), "text"), terms)
    return scored.where("toxicity < 0.5").select("doc.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates, once. Of several rows with
    one id, the one that sorts first by its columns stays. Documents without id are kept, as none of
    them can be told from the others; so are those without words, which resemble nothing."""
    groups = near_duplicates(docs)
    firsts = groups.where("doc_id = component_id").select("doc_id").distinct()
    kept = first_per_key(docs.join(firsts, "doc_id", "left_semi"), ["doc_id"], [F.col(c) for c in docs.columns])
    return kept.select(*docs.columns).union(docs.where("doc_id IS NULL"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents with each piece of personal data replaced by its kind, as in ``<email>``. Missing texts
    become empty; repeated rows are masked alike."""
    found = find_personal_data(docs.select(F.struct(*docs.columns).alias("doc"), "text"), learn_field(docs))
    changed = {"text": F.col("masked_text"), "n_chars": F.length("masked_text").cast("long")}
    return found.select(*[changed.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources reach their target weights. Documents without
    words add nothing to any source and are left out; repeated rows are documents of their own."""
    return mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document and their number, in place of its text. Missing and empty texts have
    none."""
    encoded = encode_pieces(docs.select("doc_id", "source", "text"), tokenizer_file("piece_bpe_32k.model"))
    return encoded.select("doc_id", "source", F.size("pieces").alias("n_tokens"), "pieces")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline_{name.replace(' ', '_')}")
    return docs
