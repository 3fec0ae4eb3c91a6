"""The command line: run a ready-made query over a folder of tables, or fit a model there, or apply a saved one."""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from functools import partial

from pyspark.sql import SparkSession

from skyledger.llm import models, queries
from skyledger.session import get_spark

_QUERIES = (
    queries.languages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.personal_data,
    queries.secrets,
    queries.text_duplicates,
    queries.embedding_duplicates,
    queries.sentencepiece_ids,
    queries.packed_pieces,
    queries.packed_token_matrices,
)
# Each gets a function that reads a table by its name.
_TRAINERS = {
    "language": lambda table: queries.language_model(table("documents")),
    "quality": lambda table: queries.quality_model(table("documents"), table("labels")),
    "toxicity": lambda table: queries.toxicity_model(
        table("documents"), table("labels")
    ),
    "secrets": lambda table: queries.secret_model(table("documents")),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command that the arguments name."""
    arguments = _build_parser().parse_args(argv)
    arguments.run(spark or get_spark(), arguments)


def _query(spark: SparkSession, arguments: argparse.Namespace) -> None:
    arguments.query(spark, arguments.data).write.parquet(arguments.out)


def _fit(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Fit one of the models that the ready-made queries use, and save it."""
    models.save(
        spark,
        _TRAINERS[arguments.kind](partial(queries.read_table, spark, arguments.data)),
        arguments.out,
    )


def _apply(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Write every document with the columns that a saved model adds to it."""
    docs = queries.read_table(spark, arguments.data, "documents")
    models.apply(docs, models.load(spark, arguments.model)).write.parquet(arguments.out)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m skyledger.llm", description=__doc__
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        name: str, purpose: str, out: str = "new folder for the result as Parquet"
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=purpose, description=purpose)
        command.add_argument(
            "--data",
            required=True,
            help="folder with the tables documents, labels and embeddings",
        )
        command.add_argument("--out", required=True, help=out)
        return command

    for query in _QUERIES:
        add(query.__name__, query.__doc__).set_defaults(run=_query, query=query)
    fit = add("fit", _fit.__doc__, out="new file for the model")
    fit.add_argument("kind", choices=_TRAINERS)
    fit.set_defaults(run=_fit)
    apply = add("apply", _apply.__doc__)
    apply.add_argument("--model", required=True, help="file that fit has written")
    apply.set_defaults(run=_apply)
    return parser


if __name__ == "__main__":
    main()
