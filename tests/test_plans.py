"""Checks on physical plans: where Python runs, shuffles, and plan growth."""

from __future__ import annotations

from pyspark.sql import functions as F

from quarry.operators import pagerank as R
from quarry.operators import volumes as VO
from quarry.plans import links as L
from quarry.plans import text as TX
from quarry.plans import weather as W


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_only_the_page_parser_runs_python(spark, small_dir):
    plan = plan_text(L.page_edges(spark, small_dir))
    assert plan.count("MapInArrow") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    for df in (W.station_means_report(spark, small_dir), TX.word_count_report(spark, small_dir)):
        text = plan_text(df)
        assert "Python" not in text and "MapInArrow" not in text


def test_aggregations_combine_before_the_shuffle(spark, small_dir):
    for df in (W.station_means_report(spark, small_dir), TX.word_count_report(spark, small_dir)):
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "partial_" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(W.station_means_report(spark, small_dir))
    assert "ReadSchema: struct<station:string,element:string,value:string>" in text
    assert "PushedFilters: [In(element, [TMAX,TMIN])]" in text


def test_rank_rounds_keep_a_flat_plan(spark, small_dir):
    g = L.graph_of(spark, small_dir, materialize=True)
    graph = R.prepare(g.crawled, g.edges)
    ranks = R.start_ranks(graph)
    sizes = []
    for k in range(1, 5):
        step = R.damped_round(graph, ranks)
        sizes.append(len(step._jdf.queryExecution().optimizedPlan().toString().splitlines()))
        ranks = R.store_round(graph, step, k)
    assert len(set(sizes[1:])) == 1


def test_rank_join_does_not_move_the_edges(spark, small_dir):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        g = L.graph_of(spark, small_dir, materialize=True)
        parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
        graph = R.prepare(g.crawled, g.edges, partitions=parts)
        ranks = R.store_round(graph, R.start_ranks(graph), 0)
        plan = R.damped_round(graph, ranks)._jdf.queryExecution().executedPlan().toString()
        # one exchange for the rank vector, one for the summed contributions;
        # the edges and the vertices are read bucket by bucket
        assert plan.count("Exchange hashpartitioning") == 2
        assert plan.count("Bucketed: true") == 2
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_symmetry_images_look_up_constant_places(spark):
    patches = spark.range(1).select(F.array(F.col("id").cast("double")).alias("features"))
    plan = patches.select(VO.expand_symmetries(F.col("features")).alias("images"))._jdf.queryExecution().optimizedPlan().toString()
    # where each value comes from isn't worked out again for every patch
    assert "FLOOR" not in plan and "split(" not in plan
