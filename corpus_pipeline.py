"""From raw documents to a token stream in training order.

Each stage takes a Spark session, the previous stage's output and the input folder. Its result is
written as Parquet to the shared checkpoint folder and read back, so losing an executor recomputes
at most part of one stage. Null ids, duplicate ids and extra columns pass through every stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    input_file_block_start,
    input_file_name,
    lit,
    monotonically_increasing_id,
    regexp_substr,
    size,
    struct,
)

from barmart.llm import bpe, recipes
from barmart.llm.exact_dedup import drop_exact_duplicates
from barmart.llm.frames import stored
from barmart.llm.inputs import read_table
from barmart.llm.near_dedup import drop_near_duplicates
from barmart.llm.toxicity import drop_toxic, fit_toxicity_model
from barmart.runtime import build_session


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model fitted on labelled data. Null and empty texts are kept."""
    corpus, labels = (
        read_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return drop_toxic(
        docs, fit_toxicity_model(corpus, labels), recipes.TOXICITY_THRESHOLD
    )


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace differences. Null text is treated as empty."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per near-duplicate cluster. All texts without words form a single cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample and order documents according to the curriculum, dropping texts without words."""
    return recipes.build_standard_curriculum(docs).sequence(annotate=False)


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids`` and ``n_tokens``. Null text yields no tokens.

    ``lossless`` indicates whether the ids decode back to the text. Spark does not guarantee file
    read order, so ``training_order`` records each row's position in the input files. Sort by it to
    restore the curriculum order.
    """
    file_position = struct(
        regexp_substr(input_file_name(), lit(r"(?<=/part-)\d+(?=[^/]*$)"))
        .cast("long")
        .alias("part"),
        input_file_block_start().alias("block"),
        monotonically_increasing_id().alias("serial"),
    )
    docs_with_order = docs.withColumn("training_order", file_position)
    encoded = bpe.encode_and_verify(docs_with_order, recipes.load_standard_vocabulary())
    return encoded.withColumn("n_tokens", size("token_ids")).drop("text")


STAGES = [
    ("toxicity", filter_toxicity),
    ("exact_dedup", dedup_exact),
    ("near_dedup", dedup_near),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all `STAGES` to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--input", required=True, help="folder of the documents and labels tables"
    )
    parser.add_argument("--output", required=True, help="new folder for the tokens")
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
