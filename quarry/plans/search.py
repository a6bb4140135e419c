"""Search over crawled pages.

Command line::

    python -m quarry.plans.search index <dump folder> <index folder>
    python -m quarry.plans.search find <index folder> <word>...
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import pagerank as R
from quarry.operators import search as S
from quarry.operators.pages import chosen_targets, drop_self_links, link_targets_table
from quarry.plans.links import dump_records
from quarry.session import build_session, fresh_dir, materialize, materialize_in_small_batches
from quarry.sources.readers import read_page_dump


def build_index(dump: DataFrame, path: str) -> None:
    """Rank the pages of ``dump`` (name, html) and write the index of their words; each page is parsed once."""
    records = materialize_in_small_batches(S.parse_pages(dump), "parsed-pages")
    targets = materialize(chosen_targets(records), "targets")
    ranks = R.pagerank(targets.select("name"), drop_self_links(link_targets_table(targets)))
    S.write_index(S.index_rows(records, S.chosen_records(records, dump), ranks), path)


def page_search_index(spark: SparkSession, folder: str) -> DataFrame:
    """Every word of every crawled page with its count and the page's rank, as stored in the index."""
    path = fresh_dir(spark, "search-index")
    build_index(dump_records(spark, folder), path)
    return S.read_index(spark, path).drop("shelf")


def main(argv: list[str]) -> int:
    if len(argv) < 3 or argv[0] not in ("index", "find"):
        print(__doc__)
        return 2
    spark = build_session("page-search")
    if argv[0] == "index":
        build_index(read_page_dump(spark, argv[1]), argv[2])
    else:
        S.find_pages(S.read_index(spark, argv[1]), argv[2:]).show(truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
