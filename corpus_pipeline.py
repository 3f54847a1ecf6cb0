"""From raw documents to token files: filter, deduplicate, decontaminate, mix and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data folder with auxiliary tables.
It processes the full output of the previous stage, and all but the last preserve the input columns.

Every stage treats null text as empty, allows nulls in ids and other columns, accepts extra columns
with any name, reads texts without truncation, and returns empty output for empty input.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from quakelake.llm import tables
from quakelake.llm.decontamination import drop_contaminated
from quakelake.llm.mixing import document_sizes
from quakelake.llm.quality_rules import Cascade
from quakelake.llm.queries import index_written_tokens, build_production_mix
from quakelake.llm.simhash import drop_near_duplicates
from quakelake.scratch import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail a quality rule, including empty texts. Does not deduplicate."""
    return Cascade.fit(docs).keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Empty texts form one cluster."""
    return drop_near_duplicates(docs, max_distance=4, width=4)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing at least 80% of a benchmark item. Duplicates get the same outcome."""
    return drop_contaminated(
        docs, tables.read_benchmark(spark, sf_dir), threshold=0.8, width=5
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample rows to match the source mix. Each appears at most twice, with its id unchanged."""
    return build_production_mix(document_sizes(docs)).apply(docs)


def write_token_files(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write all rows as token ids, with duplicates adjacent, and return their location index."""
    return index_written_tokens(docs, folder)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("simhash_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("token_output", write_token_files),
]


def run(spark: SparkSession, sf_dir: str, token_folder: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result as Parquet.

    Token files are written to the new folder `token_folder`, which defaults to a scratch folder.
    """
    *preprocessing_stages, (_, encode) = STAGES
    docs = tables.documents(spark, sf_dir)
    for _, stage in preprocessing_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return materialize(encode(spark, docs, sf_dir, token_folder))


def main() -> None:
    """Run the pipeline from the command line and write the index alongside the token files."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token files")
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus pipeline").getOrCreate()
    run(spark, args.data, args.output).write.parquet(f"{args.output}/index")


if __name__ == "__main__":
    main()
