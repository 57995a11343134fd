"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory, and
processes the full output of the previous stage. All but the last preserve the schema of ``docs``.
Edge cases are handled by the underlying operator, and empty input produces empty output.
"""

from argparse import ArgumentParser
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tiltbook.llm import decontamination, minhash, mixing, quality, queries
from tiltbook.llm.tables import read_corpus_table
from tiltbook.session import build_session
from tiltbook.storage.editions import (
    get_current_version_path,
    list_versions,
    new_edition,
    publish_table,
)
from tiltbook.storage.scratch import new_scratch_path

TOKEN_FOLDER = "token_files"


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including null and empty texts."""
    model = queries.fit_default_quality_model(docs, sf_dir)
    return quality.drop_low_quality(docs, model, queries.QUALITY_THRESHOLD)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each cluster of exact and near duplicates."""
    return minhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, verbatim or re-parameterised."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each whole document zero to three times, keeping its ID, to match source weights."""
    return mixing.materialise_mix(docs, queries.plan_default_mix(docs))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, token_dir: str | None = None
) -> DataFrame:
    """Publish token IDs, then read them back and return each row's offset and checksum."""
    with new_edition(
        spark, token_dir or new_scratch_path(spark, "tokens")
    ) as version_dir:
        return queries.write_and_checksum_tokens(docs, version_dir)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_ids", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the documents, checkpointing each stage's output as Parquet.

    Stage outputs and token files go to ``work_dir``, or to a new shared directory by default.
    Rerunning with the same ``work_dir`` resumes an interrupted run after its last completed stage.
    """
    work_dir = work_dir or new_scratch_path(spark, "corpus")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage_dir = f"{work_dir}/{name}"
        if stage is write_tokens:
            stage = partial(stage, token_dir=f"{work_dir}/{TOKEN_FOLDER}")
        if not list_versions(spark, stage_dir):
            publish_table(stage(spark, docs, sf_dir), stage_dir)
        docs = spark.read.parquet(get_current_version_path(spark, stage_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line and print the token file directory."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="the folder of the documents, labels and benchmark tables"
    )
    parser.add_argument(
        "work_dir", help="the folder for the stages and the token files"
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    run(spark, args.tables, args.work_dir)
    print(get_current_version_path(spark, f"{args.work_dir}/{TOKEN_FOLDER}"))


if __name__ == "__main__":
    main()
