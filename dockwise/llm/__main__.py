"""Run a corpus query on a directory of tables: `python -m dockwise.llm NAME TABLES OUTPUT`."""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from dockwise.llm import queries
from dockwise.session import build_session

_QUERIES = (
    queries.url_verdicts,
    queries.toxicity_scores,
    queries.token_digests,
    queries.secret_spans,
    queries.document_languages,
    queries.top_inner_products,
    queries.page_main_text,
    queries.embedding_duplicates,
    queries.packed_pieces,
    queries.simhash_duplicates,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the named query and write its full result as Parquet."""
    parser = ArgumentParser(prog="dockwise.llm", description=queries.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="NAME")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("tables", help="the folder of the tables")
        subparser.add_argument("output", help="a new folder for the result")
        subparser.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    arguments.query(spark or build_session(), arguments.tables).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
