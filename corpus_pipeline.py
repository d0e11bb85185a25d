"""Pipeline that converts raw documents into a token store for training.

Each stage consumes the full output of the previous one and is materialized as Parquet before the
next begins. All stages but the last preserve their input columns. The first stage drops null and
empty texts, and the second removes duplicate rows. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ladderlens.llm import queries
from ladderlens.llm.decontamination import remove_contaminated
from ladderlens.llm.near_duplicates import remove_near_duplicates
from ladderlens.llm.quality import assess_quality
from ladderlens.llm.tasks import pack_rows, unpack_rows
from ladderlens.session import start_session
from ladderlens.sources.scratch import IterationMaterializer


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove the lines and documents that fail the quality rules."""
    valid_docs = assess_quality(pack_rows(docs, text=F.col("text"))).filter("kept")
    cleaned = {
        "text": F.col("clean_text"),
        "n_chars": F.length("clean_text").cast("long"),
    }
    return unpack_rows(
        valid_docs, **{name: cleaned[name] for name in cleaned if name in docs.columns}
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of near-duplicates."""
    return remove_near_duplicates(docs, shingle_words=5, threshold=0.8)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that share ten consecutive words with the dataset's benchmark."""
    return remove_contaminated(
        docs, queries.read_table(spark, sf_dir, "benchmark"), window=10
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half of the tokens, upweighting underrepresented sources, languages and topics."""
    packed = pack_rows(
        docs, **{name: F.col(name) for name in ("doc_id", "text", "lang", "source")}
    )
    return queries.mix_documents(packed).filter(F.col("n_copies") > 0).select("row.*")


def tokenize(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the token store, then read back each document's location and checksum."""
    return queries.store_documents(docs, folder)


STAGES = [
    ("quality_rules", clean),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_output", tokenize),
]


def run(spark: SparkSession, sf_dir: str, folder: str | None = None) -> DataFrame:
    """Run all stages on a dataset's documents. Pass ``folder`` to keep the store after the run."""
    docs = queries.read_table(spark, sf_dir, "documents")
    materializer = IterationMaterializer()
    for _, stage in STAGES:
        stage_kwargs = {"folder": folder} if stage is tokenize else {}
        docs = materializer.store(stage(spark, docs, sf_dir, **stage_kwargs))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "data_set", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("store", help="a new folder for the token store")
    args = parser.parse_args()
    stored_docs = run(start_session("corpus pipeline"), args.data_set, args.store)
    n_docs, n_tokens = stored_docs.agg(
        F.count("*"), F.zeroifnull(F.sum("n_tokens"))
    ).first()
    print(f"{n_docs} documents with {n_tokens} tokens stored")


if __name__ == "__main__":
    main()
