"""Stored tables of a page dump: pages, links, and every line that was left out, with the reason.

A load replaces what earlier loads of the store have left. It becomes visible with its
commit marker, so readers see the old tables until all new ones are written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions import xhtml
from quarry.functions.columns import link_targets
from quarry.operators.pages import PARSED_SCHEMA, drop_self_links, link_targets_table
from quarry.session import materialize, materialize_in_small_batches
from quarry.sources.stores import commit_version, latest_version, read_version

OUTCOMES = ("no_colon", "empty_name", "excluded_name", "ill_formed", "used", "other_version")


def _numbered(lines: DataFrame) -> DataFrame:
    """``(row, line, name, reason)``: lines with a number, and why those are left out that need no parsing."""
    name = F.when(F.col("line").contains(":"), F.substring_index("line", ":", 1))
    reason = (F.when(name.isNull(), "no_colon").when(name == "", "empty_name").when(name.contains("~"), "excluded_name"))
    return materialize(lines.select(F.monotonically_increasing_id().alias("row"), "line", name.alias("name"), reason.alias("reason")), "dump-lines")


def _parsed(lines: DataFrame) -> DataFrame:
    """``(row, name, ok, targets)`` of the ``lines`` that could be pages."""
    # the parser hands the first column on as it is, so a line's number goes in front of its name
    page = F.expr("substring(line, length(name) + 2)")
    found = (lines.where("reason IS NULL").select(F.concat_ws(":", "row", "name").alias("name"), page.alias("html"))
             .mapInArrow(xhtml.extract_links_batches, PARSED_SCHEMA))
    parts = F.split("name", ":", 2)
    return materialize_in_small_batches(found.select(parts[0].cast("long").alias("row"), parts[1].alias("name"), "ok",
                                                     link_targets(F.col("hrefs")).alias("targets")), "parsed-lines")


def load_dump(spark: SparkSession, lines: DataFrame, store: str) -> None:
    """Load all ``lines`` (line) of a dump into the tables ``pages``, ``links``, ``quarantine`` and ``outcomes`` of ``store``.

    Of several valid lines of a name, the one whose list of link targets comes first is
    used, as in the link graph; among equal ones, any. Only names and links are shuffled, and
    the lines left out; used pages' texts stay where they are.
    """
    numbered = _numbered(lines)
    parsed = _parsed(numbered)
    used = materialize(parsed.where("ok").groupBy("name").agg(F.min(F.struct("targets", "row")).alias("best"))
                       .select("name", "best.targets", "best.row"), "used-lines")
    reason = F.when(F.col("ok"), "other_version").otherwise("ill_formed")
    others = materialize(parsed.join(used.select("row"), "row", "left_anti").select("row", reason.alias("outcome")), "other-lines")
    left_out = (numbered.where("reason IS NOT NULL").select("line", "name", F.col("reason").alias("outcome"))
                .unionByName(numbered.join(others, "row").select("line", "name", "outcome")))
    left_out = materialize(left_out, "left-out-lines")
    names = left_out.select("name", "outcome").unionByName(used.select("name", F.lit("used").alias("outcome")))
    counts = (spark.createDataFrame([(x,) for x in OUTCOMES], "outcome string")
              .join(names.withColumn("line", F.lit(1)), "outcome", "left")
              .groupBy("outcome").agg(F.count("line").alias("n_lines"), F.count_distinct("name").alias("n_names")))
    commit_version(spark, store, (latest_version(spark, store) or 0) + 1, {
        "pages": used.select("name", "targets"), "links": drop_self_links(link_targets_table(used)),
        "quarantine": left_out.select("line", "outcome"), "outcomes": counts})


def dump_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    """The table ``pages``, ``links``, ``quarantine`` or ``outcomes`` of the last finished load."""
    return read_version(spark, store, name)
